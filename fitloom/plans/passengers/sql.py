"""DuckDB reference queries for the passenger jobs."""

from fitloom.plans.sql import (
    finite_or_null_sql,
    ordered_split_sql,
    studentized_residuals_sql,
)


def _one_hot_sql(name: str, train_table: str) -> str:
    return f"""list_transform(
           (SELECT coalesce(list_sort(list_distinct(list({name}))), []) FROM {train_table}),
           lambda category: (category IS NOT DISTINCT FROM {name})::INT)"""


def _crosstab_sql(name: str) -> str:
    return f"""
SELECT {name}, count(*) FILTER (survived = 0) AS n_died,
       count(*) FILTER (survived = 1) AS n_survived,
       n_died / sum(count(*)) OVER () AS share_died,
       n_survived / sum(count(*)) OVER () AS share_survived
FROM passengers WHERE survived IN (0, 1) AND {name} IS NOT NULL GROUP BY {name}"""


_LABELLED = f"""
WITH labelled AS (
    SELECT *, {ordered_split_sql("passenger_id")} AS split FROM passengers WHERE survived IN (0, 1))"""

_RELATIVES = "coalesce(sibsp, -1) AS sibsp, coalesce(parch, -1) AS parch"

PASSENGER_FEATURES_SENTINEL = f"""{_LABELLED},
train AS (SELECT * FROM labelled WHERE split = 'train')
SELECT passenger_id, split, survived, coalesce(pclass, -1) AS pclass,
       coalesce({finite_or_null_sql("age")}, -1) AS age, {_RELATIVES},
       CASE WHEN {finite_or_null_sql("fare")} >= 0 THEN sqrt(fare) ELSE -1 END AS sqrt_fare,
       {_one_hot_sql("sex", "train")} AS sex_flags, {_one_hot_sql("embarked", "train")} AS port_flags
FROM labelled"""

PASSENGER_FEATURES_IMPUTED = f"""{_LABELLED}
SELECT source, passenger_id, coalesce(pclass, -1) AS pclass,
       floor(coalesce({finite_or_null_sql("age")}, (SELECT avg({finite_or_null_sql("age")}) FROM labelled), -1)) AS age,
       {_RELATIVES},
       CASE WHEN {finite_or_null_sql("fare")} >= 0 THEN sqrt(fare) ELSE 0 END AS sqrt_fare,
       {_one_hot_sql("sex", "labelled")} AS sex_flags, {_one_hot_sql("embarked", "labelled")} AS port_flags
FROM (SELECT 'labelled' AS source, * FROM labelled
      UNION ALL BY NAME SELECT 'score' AS source, * FROM passengers_to_score)"""

PASSENGER_FEATURES_COMPACT = f"""{_LABELLED}
SELECT passenger_id, survived, coalesce(pclass, -1) AS pclass,
       (sex IS NOT DISTINCT FROM 'male')::INT AS male, coalesce({finite_or_null_sql("age")}, -1) AS age,
       {_RELATIVES}, {_one_hot_sql("embarked", "labelled")} AS port_flags
FROM labelled"""

PASSENGER_CUSTOM_MAPPING = f"""
SELECT passenger_id, CASE WHEN {finite_or_null_sql("fare")} >= 0 THEN sqrt(fare) END AS sqrt_fare,
       list_transform(regexp_extract_all(name, '[A-Za-z0-9]+'), lambda word: lower(word))
           AS name_words
FROM passengers"""

PASSENGER_SEX_SURVIVAL_CROSSTAB = _crosstab_sql("sex")
PASSENGER_CLASS_SURVIVAL_CROSSTAB = _crosstab_sql("pclass")

PASSENGER_SURVIVAL_MOSAIC = f"""{_LABELLED},
bars AS (
    SELECT factor, category, count(*) AS size, count(*) FILTER (survived = 0) AS died,
           sum(count(*)) OVER (PARTITION BY factor) AS total,
           sum(count(*)) OVER (PARTITION BY factor ORDER BY category) AS through
    FROM (SELECT 'sex' AS factor, sex AS category, survived FROM labelled
          UNION ALL SELECT 'pclass', pclass::VARCHAR, survived FROM labelled)
    WHERE category IS NOT NULL GROUP BY factor, category)
SELECT factor, category, outcome, n, (through - size) / total AS x_offset, size / total AS width,
       below / size AS y_offset, n / size AS height, round_even(100 * n / total, 0)::INT AS percent
FROM (SELECT *, 'No' AS outcome, died AS n, 0 AS below FROM bars
      UNION ALL SELECT *, 'Yes', size - died, died FROM bars)"""

PASSENGER_CLASS_RESIDUAL_REPORT = f"""{_LABELLED}
SELECT pclass, survived, min(residual) AS residual, count(*) AS n
FROM {studentized_residuals_sql("labelled", "pclass", "survived")} GROUP BY pclass, survived"""
