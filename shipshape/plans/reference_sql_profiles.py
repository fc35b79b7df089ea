"""Reference SQL (DuckDB dialect) for the profiling, feature and text-validation queries.

Like :mod:`shipshape.plans.reference_sql`, each constant states one query's result over the
tables registered as views under their names, for the tests to compare with the Spark jobs.
"""

from shipshape.plans.reference_sql import CLEAN_ROWS, FILLED_ROWS, WINSORIZED_ROWS

_NUMERIC = ["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]
_ANALYSIS = ["Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked"]
_PROBS = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
_TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)


def _describe(source: str, columns: list[str]) -> str:
    parts = [
        f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
  stddev_samp({c}) AS std, min({c}) AS min, quantile_cont({c}, 0.25) AS q25,
  quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, max({c}) AS max
FROM ({source}) s"""
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


DESCRIBE_NUMERIC = _describe("SELECT * FROM manifest", _NUMERIC)
DESCRIBE_AFTER_CLIPPING = _describe(WINSORIZED_ROWS, ["Age", "Fare"])

QUANTILES = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({p} AS DOUBLE) AS p, quantile_cont({c}, {p}) AS value FROM manifest"
    for c in ["Age", "Fare"]
    for p in _PROBS
)

MISSING_PERCENT = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS pct_missing FROM manifest"
    for c in _ANALYSIS
)

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in _ANALYSIS)

COMPLETE_CASE_RATE = f"""
SELECT count(*) AS n_rows, count(*) FILTER (WHERE {_COMPLETE}) AS n_complete,
  100.0 * count(*) FILTER (WHERE {_COMPLETE}) / count(*) AS pct_kept,
  100.0 - 100.0 * count(*) FILTER (WHERE {_COMPLETE}) / count(*) AS pct_lost
FROM manifest
"""

HAS_MISSING = f"""
SELECT 'raw' AS stage, coalesce(bool_or(NOT ({_COMPLETE})), false) AS has_missing FROM manifest
UNION ALL
SELECT 'filled', count(*) > 0 AND ({' OR '.join(f'count({c}) = 0' for c in _ANALYSIS)}) FROM manifest
"""

VALUE_COUNTS = f"""
WITH f AS ({FILLED_ROWS})
SELECT 'Sex' AS column_name, Sex AS value, count(*) AS n FROM f WHERE Sex IS NOT NULL GROUP BY Sex
UNION ALL
SELECT 'Embarked', Embarked, count(*) FROM f WHERE Embarked IS NOT NULL GROUP BY Embarked
"""

IMPOSSIBLE_VALUES = """
SELECT 'age_negative' AS rule, count(*) FILTER (WHERE Age < 0) AS n FROM manifest
UNION ALL SELECT 'age_zero', count(*) FILTER (WHERE Age = 0) FROM manifest
UNION ALL SELECT 'age_over_100', count(*) FILTER (WHERE Age > 100) FROM manifest
UNION ALL SELECT 'fare_negative', count(*) FILTER (WHERE Fare < 0) FROM manifest
UNION ALL SELECT 'fare_zero', count(*) FILTER (WHERE Fare = 0) FROM manifest
UNION ALL SELECT 'fare_500_plus', count(*) FILTER (WHERE Fare >= 500) FROM manifest
"""

FAMILY_FEATURES = """
SELECT PassengerId, SibSp + Parch + 1 AS FamilySize,
  CASE WHEN SibSp + Parch + 1 IS NULL THEN NULL WHEN SibSp + Parch + 1 = 1 THEN 1 ELSE 0 END AS IsAlone
FROM manifest
"""

_TITLE = "nullif(trim(regexp_extract(Name, '^[^,]*,([^.]*)\\.', 1)), '')"

EXTRACT_TITLE = f"SELECT PassengerId, {_TITLE} AS Title FROM manifest"

SURVIVAL_BY_TITLE = f"""
SELECT {_TITLE} AS Title, count(*) AS n, count(*) FILTER (WHERE Survived = 1) AS survivors,
  100.0 * count(*) FILTER (WHERE Survived = 1) / count(*) AS pct_survived
FROM manifest WHERE Survived IS NOT NULL AND {_TITLE} IS NOT NULL GROUP BY 1
"""

SURVIVAL_BY_FAMILY_SIZE = """
SELECT SibSp + Parch + 1 AS FamilySize, count(*) AS n, count(*) FILTER (WHERE Survived = 1) AS survivors,
  100.0 * count(*) FILTER (WHERE Survived = 1) / count(*) AS pct_survived
FROM manifest WHERE Survived IS NOT NULL AND SibSp IS NOT NULL AND Parch IS NOT NULL GROUP BY 1
"""

_GROUP = ", ".join(_ANALYSIS)

DUPLICATE_COUNT = f"""
SELECT 'raw' AS stage, sum(n) AS n_rows, count(*) AS n_distinct, sum(n) - count(*) AS n_duplicates
FROM (SELECT count(*) AS n FROM manifest GROUP BY {_GROUP})
UNION ALL
SELECT 'clipped', sum(n), count(*), sum(n) - count(*)
FROM (SELECT count(*) AS n FROM ({WINSORIZED_ROWS}) w GROUP BY {_GROUP})
"""


def _histogram(source: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    on = f"USING ({group})" if group else "ON true"
    where = f"WHERE {group} IS NOT NULL AND x IS NOT NULL" if group else "WHERE x IS NOT NULL"
    return f"""
WITH a AS (SELECT {g}x FROM ({source}) s {where}),
r AS (SELECT {g}CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM a {'GROUP BY ' + group if group else ''}),
p AS (SELECT {g}lo, (hi - lo) / 30 AS w FROM r),
b AS (SELECT {g}x, lo, w, least(greatest(CAST(floor((x - lo) / w) AS INTEGER), 0), 29) AS q
      FROM a JOIN p {on}),
c AS (SELECT {g}CASE WHEN x < lo + q * w THEN q - 1
                     WHEN x >= lo + (q + 1) * w AND q < 29 THEN q + 1 ELSE q END AS bin FROM b),
counts AS (SELECT {g}bin, count(*) AS n FROM c GROUP BY {g}bin)
SELECT {('p.' + group + ', ') if group else ''}s.bin, p.lo + s.bin * p.w AS lower, p.lo + (s.bin + 1) * p.w AS upper,
  coalesce(counts.n, 0) AS n
FROM p CROSS JOIN (SELECT unnest(range(30)) AS bin) s
LEFT JOIN counts ON counts.bin = s.bin {('AND counts.' + group + ' = p.' + group) if group else ''}
"""


HISTOGRAM = _histogram(
    "SELECT coalesce(Age, (SELECT quantile_cont(Age, 0.5) FROM manifest)) AS x FROM manifest", None
)
AGE_HISTOGRAM_BY_CLASS = _histogram("SELECT Pclass, Age AS x FROM manifest", "Pclass")

KDE = """
WITH a AS (SELECT coalesce(Age, (SELECT quantile_cont(Age, 0.5) FROM manifest)) AS x FROM manifest),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx FROM a),
k AS (SELECT n, sd * pow(n, -0.2) AS h, mn, mx, (mx - mn) / 199 AS step, (mx - mn) / 30 AS w FROM s),
v AS (SELECT x, count(*) AS c FROM a GROUP BY x),
g AS (SELECT unnest(range(200)) AS point)
SELECT g.point, k.mn + g.point * k.step AS x,
  sum(v.c * exp(-pow(k.mn + g.point * k.step - v.x, 2) / (2 * k.h * k.h))) / (k.n * k.h * sqrt(2 * pi())) AS density,
  sum(v.c * exp(-pow(k.mn + g.point * k.step - v.x, 2) / (2 * k.h * k.h))) / (k.n * k.h * sqrt(2 * pi())) * k.n * k.w AS scaled
FROM g CROSS JOIN k CROSS JOIN v
GROUP BY g.point, k.mn, k.step, k.n, k.h, k.w
"""


def _box(source: str, stage: str) -> str:
    parts = []
    for c in ["Age", "Fare"]:
        parts.append(
            f"""SELECT '{c}' AS column_name, '{stage}' AS stage, q1, med AS median, q3,
  q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
  (SELECT min({c}) FROM ({source}) z WHERE {c} >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  (SELECT max({c}) FROM ({source}) z WHERE {c} <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  (SELECT count(*) FROM ({source}) z WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS med,
             quantile_cont({c}, 0.75) AS q3 FROM ({source}) y) q"""
        )
    return "\nUNION ALL\n".join(parts)


BOX_STATS = _box(CLEAN_ROWS, "before") + "\nUNION ALL\n" + _box(WINSORIZED_ROWS, "after")

_PAIRS = [(a, b) for i, a in enumerate(_NUMERIC) for b in _NUMERIC[i + 1:]]

CORRELATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS n,
  CASE WHEN count(*) < 2 OR stddev_samp({a}) = 0 OR stddev_samp({b}) = 0 THEN NULL
       ELSE greatest(-1.0, least(1.0, covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})))) END AS corr
FROM manifest WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in _PAIRS
)

TABLE_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null, count(*) AS n_rows FROM manifest"
    for c, t in [
        ("PassengerId", "bigint"), ("Survived", "bigint"), ("Pclass", "bigint"), ("Name", "string"),
        ("Sex", "string"), ("Age", "double"), ("SibSp", "bigint"), ("Parch", "bigint"),
        ("Ticket", "string"), ("Fare", "double"), ("Cabin", "string"), ("Embarked", "string"),
        ("Barco", "string"), ("loaded_at", "timestamp"),
    ]
)

STRATIFIED_SPLIT = """
WITH l AS (SELECT PassengerId, Survived FROM manifest WHERE Survived IS NOT NULL),
t AS (SELECT count(*) AS n, (count(*) + 4) // 5 AS t FROM l),
k AS (SELECT Survived, count(*) AS nc FROM l GROUP BY Survived),
b AS (SELECT k.Survived, (t.t * k.nc) // t.n AS base, (t.t * k.nc) % t.n AS rem, t.t FROM k, t),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, Survived) AS rk,
             t - sum(base) OVER () AS extra FROM b),
q AS (SELECT Survived, base + CASE WHEN rk <= extra THEN 1 ELSE 0 END AS quota FROM r),
o AS (SELECT l.PassengerId, l.Survived,
        row_number() OVER (PARTITION BY l.Survived ORDER BY md5('42:' || CAST(l.PassengerId AS VARCHAR))) AS pos
      FROM l)
SELECT o.PassengerId, o.Survived, o.pos <= q.quota AS is_test FROM o JOIN q USING (Survived)
"""

_LABELLED_FILLED = """
WITH l AS (SELECT * FROM manifest WHERE Survived IS NOT NULL),
ms AS (SELECT Sex AS v FROM l WHERE Sex IS NOT NULL GROUP BY Sex ORDER BY count(*) DESC, Sex LIMIT 1),
me AS (SELECT Embarked AS v FROM l WHERE Embarked IS NOT NULL GROUP BY Embarked
       ORDER BY count(*) DESC, Embarked LIMIT 1),
f AS (SELECT PassengerId, Survived,
        coalesce(CAST(Pclass AS DOUBLE), (SELECT quantile_cont(Pclass, 0.5) FROM l)) AS Pclass,
        coalesce(Age, (SELECT quantile_cont(Age, 0.5) FROM l)) AS Age,
        coalesce(CAST(SibSp AS DOUBLE), (SELECT quantile_cont(SibSp, 0.5) FROM l)) AS SibSp,
        coalesce(CAST(Parch AS DOUBLE), (SELECT quantile_cont(Parch, 0.5) FROM l)) AS Parch,
        coalesce(Fare, (SELECT quantile_cont(Fare, 0.5) FROM l)) AS Fare,
        coalesce(Sex, (SELECT v FROM ms)) AS Sex, coalesce(Embarked, (SELECT v FROM me)) AS Embarked
      FROM l),
lv AS (SELECT DISTINCT 'Sex' AS column_name, Sex AS level FROM f
       UNION SELECT DISTINCT 'Embarked', Embarked FROM f),
r AS (SELECT column_name, level,
        row_number() OVER (PARTITION BY column_name ORDER BY level) AS rn FROM lv)
"""

ONE_HOT_ENCODE = _LABELLED_FILLED + """
SELECT column_name, level, column_name || '_' || level AS indicator, rn = 1 AS dropped,
  CASE WHEN rn = 1 THEN NULL ELSE rn - 2 END AS position
FROM r
"""

DESIGN_MATRIX = _LABELLED_FILLED + """,
kept AS (SELECT column_name, level, column_name || '_' || level AS term,
           CASE WHEN column_name = 'Sex' THEN 6 + rn - 2
                ELSE 6 + (SELECT count(*) - 1 FROM r WHERE column_name = 'Sex') + rn - 2 END AS position
         FROM r WHERE rn > 1)
SELECT PassengerId, Survived, 'const' AS term, 0 AS position, 1.0 AS value FROM f
UNION ALL SELECT PassengerId, Survived, 'Pclass', 1, Pclass FROM f
UNION ALL SELECT PassengerId, Survived, 'Age', 2, Age FROM f
UNION ALL SELECT PassengerId, Survived, 'SibSp', 3, SibSp FROM f
UNION ALL SELECT PassengerId, Survived, 'Parch', 4, Parch FROM f
UNION ALL SELECT PassengerId, Survived, 'Fare', 5, Fare FROM f
UNION ALL SELECT f.PassengerId, f.Survived, k.term, k.position,
  CASE WHEN (k.column_name = 'Sex' AND f.Sex = k.level) OR (k.column_name = 'Embarked' AND f.Embarked = k.level)
       THEN 1.0 ELSE 0.0 END
FROM f CROSS JOIN kept k
"""

_TEXT_FIELDS = [
    ("PassengerId", "integer"), ("Survived", "integer"), ("Pclass", "integer"), ("Name", "text"),
    ("Sex", "text"), ("Age", "decimal"), ("SibSp", "integer"), ("Parch", "integer"),
    ("Ticket", "text"), ("Fare", "decimal"), ("Cabin", "text"), ("Embarked", "text"),
]
_DOMAIN = {"Survived": "(0, 1)", "Pclass": "(1, 2, 3)"}


def _missing(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) IN ({_TOKENS}))"


def _bad(c: str, kind: str) -> str:
    if kind == "text":
        return "false"
    pattern = "-?[0-9]+" if kind == "integer" else "-?([0-9]+\\.?[0-9]*|\\.[0-9]+)"
    sql_type = "BIGINT" if kind == "integer" else "DOUBLE"
    cond = (
        f"(NOT {_missing(c)} AND (NOT regexp_full_match(trim({c}), '{pattern}') "
        f"OR try_cast(trim({c}) AS {sql_type}) IS NULL"
    )
    if c in _DOMAIN:
        cond += f" OR try_cast(trim({c}) AS {sql_type}) NOT IN {_DOMAIN[c]}"
    return cond + "))"


def _typed(c: str, kind: str) -> str:
    if kind == "text":
        return f"CASE WHEN {_missing(c)} THEN NULL ELSE {c} END AS {c}"
    sql_type = "BIGINT" if kind == "integer" else "DOUBLE"
    return f"CASE WHEN {_missing(c)} THEN NULL ELSE try_cast(trim({c}) AS {sql_type}) END AS {c}"


LOAD_MODEL_INPUT = f"""
SELECT {', '.join(_typed(c, k) for c, k in _TEXT_FIELDS)}
FROM manifest_csv
WHERE NOT {_missing('PassengerId')}
  AND NOT ({' OR '.join(_bad(c, k) for c, k in _TEXT_FIELDS)})
"""

CSV_PARSE_QUALITY = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE {_missing(c)}) AS n_missing,
  count(*) FILTER (WHERE {_bad(c, k)}) AS n_invalid,
  count(*) FILTER (WHERE {c} LIKE ' %' OR {c} LIKE '% ') AS n_padded
FROM manifest_csv"""
    for c, k in _TEXT_FIELDS
)

IMPUTE_GROUP_MEDIAN = """
WITH g AS (SELECT Pclass, quantile_cont(Age, 0.5) AS m FROM manifest WHERE Pclass IS NOT NULL GROUP BY Pclass)
SELECT PassengerId, manifest.Pclass,
  coalesce(Age, g.m, (SELECT quantile_cont(Age, 0.5) FROM manifest)) AS Age
FROM manifest LEFT JOIN g ON manifest.Pclass IS NOT DISTINCT FROM g.Pclass
"""

AGE_MISSING_BY_CLASS = """
SELECT Pclass, count(*) AS n, count(*) FILTER (WHERE Age IS NULL) AS n_missing,
  100.0 * count(*) FILTER (WHERE Age IS NULL) / count(*) AS pct_missing
FROM manifest WHERE Pclass IS NOT NULL GROUP BY Pclass
"""

DESIGN_MATRIX_TRAIN_ONLY = """
WITH l AS (SELECT *, row_number() OVER () AS rid FROM manifest WHERE Survived IS NOT NULL),
t AS (SELECT count(*) AS n, (count(*) + 4) // 5 AS t FROM l),
k AS (SELECT Survived, count(*) AS nc FROM l GROUP BY Survived),
b AS (SELECT k.Survived, (t.t * k.nc) // t.n AS base, (t.t * k.nc) % t.n AS rem, t.t FROM k, t),
r0 AS (SELECT *, row_number() OVER (ORDER BY rem DESC, Survived) AS rk, t - sum(base) OVER () AS extra FROM b),
q AS (SELECT Survived, base + CASE WHEN rk <= extra THEN 1 ELSE 0 END AS quota FROM r0),
o AS (SELECT l.*, row_number() OVER (PARTITION BY l.Survived
        ORDER BY md5('42:' || CAST(l.PassengerId AS VARCHAR)), l.rid) AS pos FROM l),
s AS (SELECT o.*, o.pos <= q.quota AS is_test FROM o JOIN q USING (Survived)),
tr AS (SELECT * FROM s WHERE NOT is_test),
ms AS (SELECT Sex AS v FROM tr WHERE Sex IS NOT NULL GROUP BY Sex ORDER BY count(*) DESC, Sex LIMIT 1),
me AS (SELECT Embarked AS v FROM tr WHERE Embarked IS NOT NULL GROUP BY Embarked
       ORDER BY count(*) DESC, Embarked LIMIT 1),
f AS (SELECT PassengerId, Survived, is_test,
        coalesce(CAST(Pclass AS DOUBLE), (SELECT quantile_cont(Pclass, 0.5) FROM tr)) AS Pclass,
        coalesce(Age, (SELECT quantile_cont(Age, 0.5) FROM tr)) AS Age,
        coalesce(CAST(SibSp AS DOUBLE), (SELECT quantile_cont(SibSp, 0.5) FROM tr)) AS SibSp,
        coalesce(CAST(Parch AS DOUBLE), (SELECT quantile_cont(Parch, 0.5) FROM tr)) AS Parch,
        coalesce(Fare, (SELECT quantile_cont(Fare, 0.5) FROM tr)) AS Fare,
        coalesce(Sex, (SELECT v FROM ms)) AS Sex, coalesce(Embarked, (SELECT v FROM me)) AS Embarked
      FROM s),
lv AS (SELECT DISTINCT 'Sex' AS column_name, Sex AS level FROM f WHERE NOT is_test
       UNION SELECT DISTINCT 'Embarked', Embarked FROM f WHERE NOT is_test),
r AS (SELECT column_name, level, row_number() OVER (PARTITION BY column_name ORDER BY level) AS rn FROM lv),
kept AS (SELECT column_name, level, column_name || '_' || level AS term,
           CASE WHEN column_name = 'Sex' THEN 6 + rn - 2
                ELSE 6 + (SELECT count(*) - 1 FROM r WHERE column_name = 'Sex') + rn - 2 END AS position
         FROM r WHERE rn > 1)
SELECT PassengerId, Survived, 'const' AS term, 0 AS position, 1.0 AS value FROM f
UNION ALL SELECT PassengerId, Survived, 'Pclass', 1, Pclass FROM f
UNION ALL SELECT PassengerId, Survived, 'Age', 2, Age FROM f
UNION ALL SELECT PassengerId, Survived, 'SibSp', 3, SibSp FROM f
UNION ALL SELECT PassengerId, Survived, 'Parch', 4, Parch FROM f
UNION ALL SELECT PassengerId, Survived, 'Fare', 5, Fare FROM f
UNION ALL SELECT f.PassengerId, f.Survived, k.term, k.position,
  CASE WHEN (k.column_name = 'Sex' AND f.Sex = k.level) OR (k.column_name = 'Embarked' AND f.Embarked = k.level)
       THEN 1.0 ELSE 0.0 END
FROM f CROSS JOIN kept k
"""
