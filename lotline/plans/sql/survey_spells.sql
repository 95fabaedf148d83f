WITH found AS (
    SELECT DISTINCT handle, survey_year FROM surveys WHERE handle IS NOT NULL AND survey_year IS NOT NULL
), starts AS (
    SELECT f.* FROM found f ANTI JOIN found e ON e.handle = f.handle AND e.survey_year = f.survey_year - 1
), ends AS (
    SELECT f.* FROM found f ANTI JOIN found l ON l.handle = f.handle AND l.survey_year = f.survey_year + 1
)
SELECT s.handle AS Handle, s.survey_year AS first_year, min(e.survey_year) AS last_year,
       last_year - first_year + 1 AS n_years,
       min(e.survey_year) = (SELECT max(survey_year) FROM found) AS ongoing
FROM starts s JOIN ends e ON e.handle = s.handle AND e.survey_year >= s.survey_year
GROUP BY s.handle, s.survey_year
