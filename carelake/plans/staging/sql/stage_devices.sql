SELECT * FROM staged_devices
