SELECT
    *,
    len([
        described FOR described IN descriptions
        IF regexp_matches(described, 'Hypertension|Diabetes|Heart Disease|COPD|Obesity', 'i')
    ]) AS chronic_conditions
FROM profiles
