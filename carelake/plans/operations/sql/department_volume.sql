SELECT department, num_encounters, total_encounter_hours AS total_hours, avg_stay_hours
FROM department_hours
