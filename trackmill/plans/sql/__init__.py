"""Reference implementations of selected jobs in DuckDB SQL, over views named after the landing tables.

The statements are used to cross-check a job on a sample without Spark. Each file contains one SELECT, which can
reference another file's result by name and use ``_SQL_MACROS`` entries with syntax such as ``{instant: text}``.
Timestamps are timezone-naive UTC.
"""

import re
from importlib.resources import files

_WHITESPACE_PATTERN = r"[\pZ\x09-\x0d\x1c-\x1f\x85]*"
_TIME_OF_DAY_PATTERN = (
    r"[T ]((?:[01]\d|2[0-3]):\d\d)(:\d\d(?:\.\d{1,6})?)?(Z|[+-]\d\d:?\d\d)?"
)
_TIMESTAMP_PATTERN = rf"^{_WHITESPACE_PATTERN}(\d{{4}}-\d\d-\d\d)(?:{_TIME_OF_DAY_PATTERN})?{_WHITESPACE_PATTERN}$"

# Macros for parsing values; ``@`` is the placeholder for the argument.
_SQL_MACROS = {
    "instant": f"""[timezone('UTC', try_cast(
            t.day || ' ' || coalesce(nullif(t.clock, ''), '00:00') || coalesce(nullif(t.seconds, ''), ':00')
            || coalesce(nullif(t.zone, ''), 'Z') AS TIMESTAMPTZ))
        FOR t IN [regexp_extract(@, '{_TIMESTAMP_PATTERN}', ['day', 'clock', 'seconds', 'zone'])]][1]""",
    "decimal": rf"""try_cast(
        regexp_extract(@, '^{_WHITESPACE_PATTERN}([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?){_WHITESPACE_PATTERN}$', 1) AS DOUBLE)""",
    "date": rf"try_cast(regexp_extract(@, '^{_WHITESPACE_PATTERN}(\d{{4}}-\d\d-\d\d)', 1) AS DATE)",
    "sprint_ids": rf"""list_distinct([try_cast(regexp_extract(token, '^{_WHITESPACE_PATTERN}(\d+){_WHITESPACE_PATTERN}$', 1) AS BIGINT)
        FOR token IN string_split(coalesce(@, ''), ',')])""",
    "digits": r"try_cast(regexp_extract(@, '^\d+$') AS BIGINT)",
    "object": "CASE WHEN json_valid(@) THEN CASE WHEN json_type(@) = 'OBJECT' THEN @::JSON END END",
    "utc": "timezone('UTC', @)",
}


def _render_select(name: str) -> str:
    template = files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(
        r"\{(\w+): ([^{}]+)\}",
        lambda match: _SQL_MACROS[match[1]].replace("@", f"({match[2]})"),
        template,
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return a SQL file's direct and transitive dependencies in topological order."""
    table_names = re.findall(r"\b(?:FROM|JOIN) (\w+)", _render_select(name))
    direct_deps = [
        table
        for table in table_names
        if files(__package__).joinpath(f"{table}.sql").is_file()
    ]
    return list(
        dict.fromkeys(
            cte_name
            for dep in direct_deps
            for cte_name in (*_resolve_dependencies(dep), dep)
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained statement for the named SQL file, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_render_select(cte_name)})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL files, without the extension."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__package__).iterdir()
        if file.name.endswith(".sql")
    )
