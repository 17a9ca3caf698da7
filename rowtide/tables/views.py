"""SQL builders for merge-on-read views over a replica's base, change and commit tables."""

from __future__ import annotations

from collections.abc import Sequence

from rowtide.functions.text import quote_name

IS_LIVE = "op IS DISTINCT FROM 'd'"


def current_rows_sql(
    base: str, recent: str | None, key: Sequence[str], columns: Sequence[str]
) -> str:
    """Return SQL for the rows in ``base`` and ``recent`` that no later change supersedes.

    The base is bucketed by key, so only the changed keys are shuffled. They are never broadcast:
    Spark underestimates the size of keys from wide rows and would collect them all on every read.
    """
    select_list = ", ".join(map(quote_name, columns))
    if recent is None:
        return f"SELECT {select_list} FROM {base}"
    key_match = " AND ".join(
        f"later.{name} = stored.{name}" for name in map(quote_name, key)
    )
    anti_join = (
        f"stored LEFT ANTI JOIN {recent} later ON {key_match} AND NOT later._appended"
    )
    select_clause = f"SELECT /*+ MERGE(later) */ {select_list}"
    return (
        f"{select_clause} FROM {base} {anti_join} UNION ALL "
        f"{select_clause} FROM {recent} {anti_join} AND later.batch_id > stored.batch_id"
    )


def versions_sql(
    commits: str, changes: str, key: Sequence[str], columns: Sequence[str]
) -> str:
    """Return SQL for the live rows at every commit, to be filtered by ``commit_hash`` or time.

    Spark pushes the filter down to the commit table, broadcasts one small row per batch of the
    selected version, and prunes the change table to those batch partitions.
    """
    commit_columns = "commit_batch, commit_hash, committed_at, superseded_at"
    return f"""
        SELECT {commit_columns}, {", ".join(map(quote_name, columns))}
        FROM (
            SELECT /*+ BROADCAST(chosen) */ *, max(if(_appended, 0, batch_id)) OVER (
                PARTITION BY {commit_columns}, {", ".join(map(quote_name, key))}) AS _replaced_in
            FROM {changes}
            JOIN (
                SELECT {commit_columns}, explode(sequence(first_batch, commit_batch)) AS batch_id
                FROM (
                    SELECT *, batch_id AS commit_batch,
                        lead(committed_at, 1, TIMESTAMP '9999-01-01 00:00:00Z')
                            OVER (ORDER BY batch_id) AS superseded_at
                    FROM {commits})
            ) chosen USING (batch_id))
        WHERE batch_id >= _replaced_in AND {IS_LIVE}"""
