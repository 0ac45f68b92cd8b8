"""Reference SQL (DuckDB dialect) for the shopper jobs, used by the tests."""

from __future__ import annotations

from tabprep.functions.split import hash_unit_sql

_G = "lower(trim(gender))"

MALL_ONE_HOT_SQL = f"""
SELECT customer_id, age, annual_income, spending_score,
  CASE WHEN {_G} = 'female' THEN 1 ELSE 0 END AS gender_female,
  CASE WHEN {_G} = 'male' THEN 1 ELSE 0 END AS gender_male
FROM mall_customers"""

MALL_AGE_BINS_SQL = """
SELECT customer_id, age,
  CASE WHEN age > 0 AND age <= 40 THEN '40_and_under' WHEN age > 40 AND age <= 80 THEN 'over_40' END AS age_bin
FROM mall_customers"""

MALL_INCOME_INTERVALS_SQL = """
SELECT customer_id, annual_income,
  CASE WHEN annual_income > 0 AND annual_income <= 50 THEN '(0, 50]'
       WHEN annual_income > 50 AND annual_income <= 60 THEN '(50, 60]'
       WHEN annual_income > 60 AND annual_income <= 90 THEN '(60, 90]'
       WHEN annual_income > 90 AND annual_income <= 150 THEN '(90, 150]' END AS income_bin
FROM mall_customers"""


def _box_sql(src: str, group: str, value: str, group_alias: str) -> str:
    return f"""
WITH s AS ({src}),
q AS (SELECT {group} AS g, count(*) AS n, quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
             quantile_cont({value}, 0.75) AS q3 FROM s GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.g AS {group_alias}, f.n::BIGINT AS n, f.q1, f.median, f.q3,
  min(s.{value}) FILTER (WHERE s.{value} >= f.lo)::DOUBLE AS lower_whisker,
  max(s.{value}) FILTER (WHERE s.{value} <= f.hi)::DOUBLE AS upper_whisker,
  count(*) FILTER (WHERE s.{value} < f.lo)::BIGINT AS n_low_outliers,
  count(*) FILTER (WHERE s.{value} > f.hi)::BIGINT AS n_high_outliers
FROM s JOIN f ON s.{group} = f.g
GROUP BY f.g, f.n, f.q1, f.median, f.q3"""


SPENDING_BOX_BY_GENDER_SQL = _box_sql(
    f"SELECT {_G} AS gk, spending_score FROM mall_customers WHERE spending_score IS NOT NULL AND {_G} IN ('female', 'male')",
    "gk", "spending_score", "gender")

SPENDING_DENSITY_BY_GENDER_SQL = f"""
WITH s AS (SELECT {_G} AS gender, spending_score::DOUBLE AS v FROM mall_customers
           WHERE spending_score IS NOT NULL AND {_G} IN ('female', 'male')),
st AS (SELECT gender, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM s GROUP BY gender
       HAVING count(*) >= 2 AND stddev_samp(v) > 0),
g AS (SELECT gender, n, sd * pow(n, -1.0 / 5.0) AS h, j::INTEGER AS j, lo + j * (hi - lo) / 49 AS x FROM st, range(0, 50) t(j))
SELECT g.gender, g.j, g.x, sum(exp(-0.5 * pow((g.x - s.v) / g.h, 2)) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g JOIN s ON s.gender = g.gender GROUP BY g.gender, g.j, g.x, g.n, g.h"""


def _bin(x: str, lo: str, hi: str, bins: int = 10) -> str:
    """Left-closed bin 1..bins against explicit edges (constant column: +/- 0.5)."""
    a = f"(CASE WHEN {hi} = {lo} THEN {lo} - 0.5 ELSE {lo} END)"
    b = f"(CASE WHEN {hi} = {lo} THEN {lo} + 0.5 ELSE {hi} END)"
    terms = " + ".join(f"(CASE WHEN {x} >= {a} + {i} * ({b} - {a}) / {bins} THEN 1 ELSE 0 END)" for i in range(1, bins))
    return f"(CASE WHEN {x} IS NULL THEN NULL ELSE 1 + {terms} END)::INTEGER"


INCOME_SPENDING_SCATTER_BINS_SQL = f"""
WITH s AS (SELECT * FROM mall_customers WHERE annual_income IS NOT NULL AND spending_score IS NOT NULL),
r AS (SELECT min(annual_income)::DOUBLE AS i0, max(annual_income)::DOUBLE AS i1,
             min(spending_score)::DOUBLE AS s0, max(spending_score)::DOUBLE AS s1 FROM s)
SELECT {_bin('annual_income', 'i0', 'i1')} AS income_bin, {_bin('spending_score', 's0', 's1')} AS spending_bin,
  count(*)::BIGINT AS n, avg(age) AS mean_age
FROM s, r GROUP BY 1, 2"""

FACETED_SCATTER_BY_AGE_BAND_SQL = f"""
WITH s AS (SELECT * FROM mall_customers WHERE annual_income IS NOT NULL AND spending_score IS NOT NULL),
r AS (SELECT min(annual_income)::DOUBLE AS i0, max(annual_income)::DOUBLE AS i1,
             min(spending_score)::DOUBLE AS s0, max(spending_score)::DOUBLE AS s1 FROM s),
b AS (SELECT CASE WHEN age > 0 AND age <= 30 THEN '(0, 30]' WHEN age > 30 AND age <= 40 THEN '(30, 40]'
                  WHEN age > 40 AND age <= 80 THEN '(40, 80]' END AS age_band, * FROM s)
SELECT age_band, {_bin('annual_income', 'i0', 'i1')} AS income_bin, {_bin('spending_score', 's0', 's1')} AS spending_bin,
  count(*)::BIGINT AS n
FROM b, r WHERE age_band IS NOT NULL GROUP BY 1, 2, 3"""

_PAIR_COLS = ["age", "is_male", "annual_income", "spending_score"]


def _pair_sql() -> str:
    base = f"""WITH s AS (SELECT age::DOUBLE AS age, (CASE WHEN {_G} = 'male' THEN 1 ELSE 0 END)::DOUBLE AS is_male,
  annual_income::DOUBLE AS annual_income, spending_score::DOUBLE AS spending_score FROM mall_customers),
r AS (SELECT {', '.join(f'min({c}) AS {c}_lo, max({c}) AS {c}_hi' for c in _PAIR_COLS)} FROM s),
b AS (SELECT {', '.join(_bin(c, f'{c}_lo', f'{c}_hi') + f' AS {c}' for c in _PAIR_COLS)} FROM s, r)"""
    parts = []
    for c in _PAIR_COLS:
        parts.append(f"SELECT '{c}' AS col_x, '{c}' AS col_y, i::INTEGER AS x_bin, NULL::INTEGER AS y_bin,"
                     f" (SELECT count(*) FROM b WHERE b.{c} = i)::BIGINT AS n FROM range(1, 11) t(i)")
    for i, a in enumerate(_PAIR_COLS):
        for c in _PAIR_COLS[i + 1:]:
            parts.append(f"SELECT '{a}' AS col_x, '{c}' AS col_y, {a} AS x_bin, {c} AS y_bin, count(*)::BIGINT AS n"
                         f" FROM b WHERE {a} IS NOT NULL AND {c} IS NOT NULL GROUP BY {a}, {c}")
    return base + "\n" + "\nUNION ALL\n".join(parts)


MALL_PAIR_BINS_SQL = _pair_sql()


def _outliers(src: str, cols: list[str]) -> str:
    parts = [f"s0 AS (SELECT * FROM {src})"]
    for i, c in enumerate(cols):
        parts.append(f"f{i} AS (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM s{i})")
        parts.append(f"s{i + 1} AS (SELECT s{i}.* FROM s{i}, f{i} WHERE {c} > q1 - 1.5 * (q3 - q1) AND {c} < q3 + 1.5 * (q3 - q1))")
    return "WITH " + ",\n".join(parts)


_SPLIT = "CASE WHEN {u} < 0.2 THEN 'test' WHEN {u} < 0.44 THEN 'validate' ELSE 'train' END"

MALL_PREPARED_SPLITS_SQL = (
    _outliers("mall_customers", ["age", "annual_income", "spending_score"])
    + f"\nSELECT customer_id, gender, age, annual_income, spending_score, {_SPLIT.format(u=hash_unit_sql('customer_id', 123))} AS split FROM s3")

MALL_FEATURE_SPLITS_SQL = f"""
WITH s AS (SELECT *, (CASE WHEN {_G} = 'male' THEN 1 ELSE 0 END)::INTEGER AS is_male,
                  {_SPLIT.format(u=hash_unit_sql('customer_id', 1349))} AS split FROM mall_customers),
r AS (SELECT min(age) AS a0, max(age) AS a1, min(annual_income) AS i0, max(annual_income) AS i1 FROM s WHERE split = 'train')
SELECT customer_id, gender, age, annual_income, spending_score, is_male, split,
  (age - a0) / (CASE WHEN a1 = a0 THEN 1 ELSE a1 - a0 END)::DOUBLE AS age_scaled,
  (annual_income - i0) / (CASE WHEN i1 = i0 THEN 1 ELSE i1 - i0 END)::DOUBLE AS annual_income_scaled
FROM s, r"""
