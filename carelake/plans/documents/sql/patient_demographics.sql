SELECT
    id AS patient_source_id,
    {'first': first_name, 'last': last_name, 'prefix': prefix, 'suffix': suffix} AS name,
    birthdate,
    age,
    gender,
    race,
    ethnicity,
    marital AS marital_status,
    struct_pack(address, city, state, zip, coordinates := struct_pack(lat, lon)) AS location
FROM patients
