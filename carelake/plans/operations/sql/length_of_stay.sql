SELECT * FROM department_stay_lengths
