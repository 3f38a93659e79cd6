"""Helpers shared by the jobs."""

from __future__ import annotations

from castlens import schema as S


def quoted(c: str) -> str:
    """A column name quoted for SQL."""
    return '"' + c.replace('"', '""') + '"'


def union_sql(parts: list[str]) -> str:
    """Stack SELECT statements."""
    return "\nUNION ALL\n".join(parts)


# Shots with repeated ids counted once; copies are equal in every column.
UNIQUE_SHOTS_CTE = "s AS (SELECT DISTINCT * FROM casting_shots)"

# The analysis table in SQL, for reference queries built on it.
ANALYSIS_CTE = (
    UNIQUE_SHOTS_CTE
    + ",\na AS (SELECT * EXCLUDE (upper_mold_temp3) REPLACE (CAST(passorfail AS INTEGER) AS passorfail) FROM s"
    + " WHERE upper_mold_temp1 < 1400 AND upper_mold_temp2 < 1400"
    + " AND cast_pressure IS NOT NULL AND biscuit_thickness IS NOT NULL AND passorfail IS NOT NULL)"
)

STUDIED_LONG_CTE = (
    "f AS ("
    + union_sql(
        [f"SELECT '{c}' AS feature, CAST({quoted(c)} AS DOUBLE) AS value, passorfail FROM a" for c in S.STUDIED_FEATURES]
    )
    + ")"
)
