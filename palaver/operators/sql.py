"""Shared fragments for the reference SQL kept beside each job.

The reference SQL states, in DuckDB's dialect and over tables registered under
their own names, what a job must return. The tests run it and compare; it is
written in a different shape from the Spark plan (separate aggregates merged,
where the Spark job fuses them).
"""

# Current row of every thread, and messages with redeliveries removed.
CURRENT = ("cur AS (SELECT * FROM threads QUALIFY row_number() OVER "
           "(PARTITION BY thread_id ORDER BY revision DESC) = 1)")
MSG = "msg AS (SELECT * FROM messages QUALIFY row_number() OVER (PARTITION BY message_id) = 1)"


def round1(total: str, count: str) -> str:
    """Exact mean rounded half away from zero to one decimal, as SQL text."""
    return (f"CAST(sign({total}) * ((20 * abs({total}) + {count}) // (2 * {count})) / 10.0 AS DOUBLE)")


def bucket(t: str, interval: int = 86400) -> str:
    return f"({t} - ({t} % {interval}))"
