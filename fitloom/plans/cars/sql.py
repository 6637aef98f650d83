"""DuckDB reference queries for the car jobs."""

from fitloom.plans.sql import studentized_residuals_sql

CAR_FEATURE_MATRIX = """
WITH complete AS (SELECT * FROM cars WHERE isfinite(COLUMNS(*)::DOUBLE))
SELECT line_id, mpg,
       [cylinders, displacement, horsepower, weight, acceleration, model_year] || list_transform(
           (SELECT list(DISTINCT origin ORDER BY origin) FROM complete),
           lambda category: (category = origin)::DOUBLE) AS features
FROM complete"""

CAR_STUDENTIZED_RESIDUALS = f"""
SELECT line_id, fitted, leverage, residual FROM {studentized_residuals_sql("cars", "weight", "mpg")}"""

CAR_MPG_DENSITY = """
SELECT feature, floor(steps)::BIGINT AS feature_cell, floor(mpg / 2)::BIGINT AS mpg_cell,
       count(*) AS n
FROM (SELECT 'weight' AS feature, weight / 250 AS steps, mpg FROM cars
      UNION ALL SELECT 'horsepower', horsepower / 10, mpg FROM cars
      UNION ALL SELECT 'displacement', displacement / 25, mpg FROM cars)
WHERE isfinite(steps) AND isfinite(mpg)
GROUP BY ALL"""
