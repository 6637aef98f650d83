"""DuckDB reference queries for the digit jobs."""

from fitloom.plans.sql import ordered_split_sql

_VALID = "len(pixels) = 196 AND list_count(pixels) = 196"


def _nearest_neighbours_sql(query_table: str, reference_table: str, k: int) -> str:
    return f"""
    SELECT line_id, generate_subscripts(nearest, 1)::INT AS place,
           unnest(nearest, recursive := true)
    FROM (SELECT line_id,
                 (SELECT list_sort(list({{
                             distance: list_distance(q.pixels::DOUBLE[], s.pixels::DOUBLE[]),
                             neighbour_id: s.line_id, label: s.label}}))[:{k}]
                  FROM {reference_table} s) AS nearest
          FROM {query_table} q)"""


DIGIT_NEAREST_NEIGHBOURS = f"""
WITH wanted AS (SELECT * FROM digits_to_score WHERE {_VALID}),
known AS (SELECT * FROM digits WHERE {_VALID})
SELECT line_id, place, neighbour_id, label, distance FROM ({_nearest_neighbours_sql("wanted", "known", 5)})"""

DIGIT_HOLDOUT_CLASSIFICATION = f"""
WITH images AS (
    SELECT *, {ordered_split_sql("line_id")} AS split FROM digits WHERE {_VALID} AND label IS NOT NULL),
train AS (SELECT * FROM images WHERE split = 'train'),
test AS (SELECT * FROM images WHERE split = 'test'),
votes AS (
    SELECT line_id, label AS predicted FROM ({_nearest_neighbours_sql("test", "train", 10)})
    GROUP BY line_id, label
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY count(*) DESC, label) = 1)
SELECT line_id, label, predicted,
       avg((label IS NOT DISTINCT FROM predicted)::INT) OVER () AS accuracy
FROM test LEFT JOIN votes USING (line_id)"""

DIGIT_MULTICLASS_AUC = f"""
WITH scored AS ({DIGIT_HOLDOUT_CLASSIFICATION}),
pairs AS (
    SELECT class, label = class AS is_it, predicted IS NOT DISTINCT FROM class AS called_it
    FROM (SELECT *, unnest((SELECT list(DISTINCT label) FROM scored)) AS class FROM scored)),
areas AS (
    SELECT class, count(*) FILTER (is_it) AS support,
           (avg(called_it::INT) FILTER (is_it) + 1 - avg(called_it::INT) FILTER (NOT is_it)) / 2
               AS auc
    FROM pairs GROUP BY ROLLUP (class))
SELECT coalesce(class::VARCHAR, 'micro') AS scope, support, auc FROM areas
UNION ALL SELECT 'macro', sum(support)::BIGINT, avg(auc) FROM areas WHERE class IS NOT NULL
UNION ALL SELECT 'weighted', sum(support)::BIGINT, sum(auc * support) / sum(support)
          FROM areas WHERE class IS NOT NULL"""

DIGIT_NEIGHBOUR_COUNT_SEARCH = f"""
WITH images AS (SELECT * FROM digits WHERE {_VALID} AND label IS NOT NULL),
others AS (
    SELECT line_id, label, row_number() OVER (PARTITION BY line_id ORDER BY place) AS place
    FROM ({_nearest_neighbours_sql("images", "images", 11)}) WHERE neighbour_id <> line_id),
votes AS (
    SELECT line_id, k, label FROM (SELECT *, unnest(generate_series(place, 10)) AS k FROM others)
    GROUP BY line_id, k, label
    QUALIFY row_number() OVER (PARTITION BY line_id, k ORDER BY count(*) DESC, label) = 1),
tallies AS (
    SELECT k::INT AS k, (SELECT count(*) FROM images) AS n, count(line_id) AS n_correct
    FROM generate_series(1, 10) counts(k)
    LEFT JOIN (FROM votes SEMI JOIN images USING (line_id, label)) USING (k)
    GROUP BY k)
SELECT *, n_correct / nullif(n, 0) AS accuracy,
       n > 0 AND row_number() OVER (ORDER BY n_correct DESC, k) = 1 AS best
FROM tallies"""

DIGIT_LABEL_INDICATORS = """
SELECT line_id, class_label, (label IS NOT DISTINCT FROM class_label)::INT AS indicator
FROM (SELECT *, unnest((SELECT list_distinct(list(label)) FROM digits)) AS class_label
      FROM digits)"""
