SELECT * FROM department_hours
