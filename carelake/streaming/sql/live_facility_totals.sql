SELECT * FROM running_facility_totals
