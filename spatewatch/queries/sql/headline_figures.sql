-- A select list: the headline figures of a group of provinces.
count(*) AS provinces_monitored,
avg(risk_score) AS avg_risk_score,
printf('%.2f', avg(risk_score)) AS avg_risk_label,
count(*) FILTER (risk_score >= 0.70) AS high_risk_provinces
