SELECT * FROM facility_stay_lengths
