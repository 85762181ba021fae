SELECT * FROM staged_imaging_studies
