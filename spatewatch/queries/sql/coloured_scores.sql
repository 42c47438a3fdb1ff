-- A relation named "scores" with the percentage, label and colour of its risk_score.
WITH gradient(step, from_colour, to_colour) AS (
    VALUES
        (0, [245, 240, 24], [122, 233, 28]),
        (1, [122, 233, 28], [42, 201, 92]),
        (2, [42, 201, 92], [64, 150, 205]),
        (3, [64, 150, 205], [120, 76, 190])
),
placed AS (
    SELECT *, CASE WHEN risk_score > 1 THEN 1 WHEN risk_score < 0 THEN 0 ELSE risk_score END / 0.25 AS place FROM scores
)
SELECT placed.* EXCLUDE (place),
    round_even(risk_score * 100 * 10, 0) / 10 AS risk_pct,
    printf('%.1f%%', risk_pct) AS risk_label,
    round_even(from_colour[1] + (to_colour[1] - from_colour[1]) * (place - step), 0)::INTEGER AS r,
    round_even(from_colour[2] + (to_colour[2] - from_colour[2]) * (place - step), 0)::INTEGER AS g,
    round_even(from_colour[3] + (to_colour[3] - from_colour[3]) * (place - step), 0)::INTEGER AS b
FROM placed LEFT JOIN gradient ON step = least(floor(place), 3)
