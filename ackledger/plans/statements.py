"""Reference implementations of the named queries in plain DuckDB SQL, not optimized for scale.

Each file in ``sql/`` is one SELECT over the input tables and the dependencies listed in its ``-- uses:`` line.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"

# Queries that produce the same tables through different implementations share a statement.
_SHARED_STATEMENTS = {
    "ack_reconcile_stream": "reconciled_tables",
    "ack_reconcile_backfill": "reconciled_tables",
    "ack_reconcile_database": "reconciled_tables",
    "ack_database_sink_stream": "reconciled_tables",
    "ack_reconcile_resume": "reconciled_tables",
    "ack_reconcile_growing_log": "tables_after_growing_log",
}

# Queries that read a subset of raw_acks, mapped to the SQL file that selects it.
_RECORD_SOURCES = {"ack_reconcile_resume": "unread_records"}


def has_statement(query_name: str) -> bool:
    return (
        _SQL_FOLDER / f"{_SHARED_STATEMENTS.get(query_name, query_name)}.sql"
    ).is_file()


def statement(query_name: str) -> str:
    """Build a self-contained statement for a query or any other file in ``sql/``, with its dependencies as CTEs."""
    source_name = _RECORD_SOURCES.get(query_name)
    ctes = {source_name: _read(source_name)} if source_name else {}

    def add_cte(name: str) -> None:
        if name not in ctes:
            sql = _read(name)
            for dependency in re.findall(
                r"\w+", "".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
            ):
                add_cte(dependency)
            ctes[name] = re.sub(r"\braw_acks\b", source_name or "raw_acks", sql)

    final_cte = _SHARED_STATEMENTS.get(query_name, query_name)
    add_cte(final_cte)
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {final_cte}"


def _read(name: str) -> str:
    return (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
