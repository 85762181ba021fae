SELECT DISTINCT event_id, kind, event_time, event_time::DATE AS activity_date, org_name AS facility
FROM activity_feed
LEFT JOIN staged_organizations ON id = organization
