WITH delivered AS (SELECT * FROM observations)
SELECT * FROM (${cleaned_fields})
