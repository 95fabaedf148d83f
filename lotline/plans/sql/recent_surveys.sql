SELECT DISTINCT handle AS Handle, true AS VacantSurvery FROM surveys WHERE survey_year >= 2017
