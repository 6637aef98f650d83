"""DuckDB SQL fragments shared by the `sql` module of each job family.

Those modules define the expected job results in single-node SQL, over views named after the
input tables. They serve as a specification, and the tests compare job output against them.
"""


def finite_or_null_sql(expr: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def ordered_split_sql(order_by: str) -> str:
    """Build a split expression: 'train' for the first floor(0.8 n) rows in order, else 'test'."""
    return (
        f"CASE WHEN row_number() OVER (ORDER BY {order_by}) <= count(*) OVER () * 4 // 5 "
        "THEN 'train' ELSE 'test' END"
    )


def roc_auc_sql(relation: str, label: str, score: str, by: str = "0") -> str:
    """Build a subquery that computes `auc` per group (`part`) from the ranks of positive rows."""
    return f"""(
    SELECT part,
           (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
               / nullif(sum(label) * sum(1 - label), 0) AS auc
    FROM (SELECT {by} AS part, {label} AS label,
                 rank() OVER (PARTITION BY {by} ORDER BY {score})
                     + (count(*) OVER (PARTITION BY {by}, {score}) - 1) / 2 AS mid_rank
          FROM {relation} WHERE {score} IS NOT NULL)
    GROUP BY part)"""


def studentized_residuals_sql(relation: str, x: str, y: str) -> str:
    """Build a subquery that regresses `y` on `x` and adds `fitted`, `leverage` and `residual`."""
    return f"""(
    SELECT *, ({y} - fitted) / nullif(
               sqrt(sum(({y} - fitted) ** 2) OVER () / (count(*) OVER () - 2) * (1 - leverage)), 0
           ) AS residual
    FROM (SELECT *,
                 regr_intercept({y}, {x}) OVER () + regr_slope({y}, {x}) OVER () * {x} AS fitted,
                 1 / count(*) OVER ()
                     + ({x} - avg({x}) OVER ()) ** 2 / regr_sxx({y}, {x}) OVER () AS leverage
          FROM {relation} WHERE isfinite({x}) AND isfinite({y})))"""
