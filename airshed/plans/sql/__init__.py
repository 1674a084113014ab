"""DuckDB reference queries that tests compare with job output. They are not designed to scale.

``NAME.sql`` corresponds to the job of that name and reads the input tables as views. It may use the CTEs in
``shared/`` and the macros below. A first line of ``-- open: a, b`` lists nondeterministic result columns,
such as processing times. Means are exact only for levels below 1e29 with up to nine decimal places.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent

_DECIMAL_CAST_SQL = "TRY_CAST(CAST({0} AS VARCHAR) AS DECIMAL(38, 9))"
_SUM_NANOS_SQL = (
    f"CAST(replace(CAST(sum({_DECIMAL_CAST_SQL}) AS VARCHAR), '.', '') AS HUGEINT)"
)
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

_MACROS = {
    "as_number": (
        r"CAST(nullif(regexp_extract({0}, "
        r"'^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?Infinity|NaN)\s*$', 1), '') AS DOUBLE)"
    ),
    "as_year_first": (
        rf"CASE WHEN regexp_full_match({{0}}, '\d\d\d\d-\d\d-\d\d {_TIME_PATTERN}') "
        "THEN try_strptime({0}, '%Y-%m-%d %H:%M:%S') END"
    ),
    "as_day_first": (
        rf"CASE WHEN regexp_full_match({{0}}, '\d\d-\d\d-\d\d\d\d {_TIME_PATTERN}') "
        "THEN try_strptime({0}, '%d-%m-%Y %H:%M:%S') END"
    ),
    "as_utc": "make_timestamp(epoch_us({0}))",
    "as_object": "CASE WHEN json_valid({0}) THEN CASE WHEN json_type({0}) = 'OBJECT' THEN {0} END END",
    "exact_sum": f"sum({_DECIMAL_CAST_SQL})",
    "rounded": f"coalesce(CAST(round({_DECIMAL_CAST_SQL}, 2) AS DOUBLE), {{0}})",
    "rounded_mean": (
        f"sign({_SUM_NANOS_SQL}) * CAST((abs({_SUM_NANOS_SQL}) + 5000000 * count({_DECIMAL_CAST_SQL})) "
        f"// nullif(10000000 * count({_DECIMAL_CAST_SQL}), 0) AS DOUBLE) / 100"
    ),
}


def names() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def get_omitted_columns(job_name: str) -> list[str]:
    """Return the result columns that a job's reference query omits."""
    match = re.match(r"-- open: (.*)", (_SQL_FOLDER / f"{job_name}.sql").read_text())
    return match[1].split(", ") if match else []


def get_job_sql(job_name: str) -> str:
    """Return a job's fully expanded reference query."""
    return expand_query((_SQL_FOLDER / f"{job_name}.sql").read_text())


def expand_query(query: str) -> str:
    """Prepend the shared CTEs that a query depends on and expand its macros."""
    shared_queries = {
        path.stem: path.read_text()
        for path in sorted((_SQL_FOLDER / "shared").glob("*.sql"))
    }
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in shared_queries and name not in ctes:
                collect_ctes(shared_queries[name])
                ctes[name] = f"{name} AS (\n{shared_queries[name]})"

    collect_ctes(query)
    if ctes:
        query = "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query}\n)"
    macro_pattern = rf"\b({'|'.join(_MACROS)})\(([\w.]+)\)"
    return re.sub(
        macro_pattern, lambda match: f"({_MACROS[match[1]].format(match[2])})", query
    )
