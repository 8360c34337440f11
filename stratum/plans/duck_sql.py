"""DuckDB spellings of the column rules, used to state expected results in SQL.

These fragments let the DuckDB statements beside each job say what the job returns
over the same tables, so tests can compare the Spark result with an independent
engine. They are text only; nothing here runs on Spark.
"""

# Unicode White_Space characters plus U+001C to U+001F, as an RE2 class.
WHITE_CLASS = (
    r"[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
DATE_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"
DATE_FORMAT = "%Y-%m-%dT%H:%M:%SZ"


def blank(s: str) -> str:
    return f"({s} IS NULL OR regexp_full_match({s}, '{WHITE_CLASS}*'))"


def list_blank(a: str) -> str:
    return f"({a} IS NULL OR len({a}) = 0)"


def valid(p: str) -> str:
    return (
        f"coalesce(regexp_full_match({p}, '{DATE_SHAPE}') AND substr({p}, 1, 4) <> '0000' "
        f"AND try_strptime({p}, '{DATE_FORMAT}') IS NOT NULL, false)"
    )


def instant(p: str) -> str:
    return f"(CASE WHEN {valid(p)} THEN try_strptime({p}, '{DATE_FORMAT}') END)"


def month(p: str) -> str:
    return f"(CASE WHEN {valid(p)} THEN substr({p}, 1, 7) END)"


def versioned(i: str) -> str:
    return (
        f"(CASE WHEN {i} IS NOT NULL THEN regexp_replace(regexp_extract({i}, '(?s)/abs/(.+)', 1), "
        f"'(\\r\\n|\\n|\\r)$', '') END)"
    )


def key(i: str) -> str:
    return f"regexp_replace({versioned(i)}, 'v[0-9]+$', '')"


def version(i: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({versioned(i)}, 'v([0-9]+)$', 1), '') AS INTEGER)"


def joined(a: str) -> str:
    return f"coalesce(array_to_string({a}, ', '), '')"


def missing(prefix: str = "") -> str:
    p = prefix
    return (
        f"list_filter([CASE WHEN {blank(p + 'id')} THEN 'id' END, CASE WHEN {blank(p + 'title')} THEN 'title' END, "
        f"CASE WHEN {list_blank(p + 'authors')} THEN 'authors' END, "
        f"CASE WHEN {blank(p + 'published')} THEN 'published' END], lambda x: x IS NOT NULL)"
    )


def pre_reason(prefix: str = "") -> str:
    return (
        f"(CASE WHEN len({missing(prefix)}) > 0 THEN 'missing_fields:' || array_to_string({missing(prefix)}, ',') "
        f"WHEN NOT {valid(prefix + 'published')} THEN 'invalid_published_date' END)"
    )


def phrase_match(phrase: str) -> str:
    p = phrase.lower().replace("'", "''")
    return (
        f"(coalesce(contains(lower(title), '{p}'), false) OR coalesce(contains(lower(summary), '{p}'), false) "
        f"OR coalesce(len(list_filter(authors, lambda x: contains(lower(x), '{p}'))) > 0, false) "
        f"OR coalesce(len(list_filter(categories, lambda x: contains(lower(x), '{p}'))) > 0, false))"
    )


def utc(ts: str) -> str:
    """A stored instant as a UTC wall-clock timestamp."""
    return f"timezone('UTC', {ts})"


def tagged_cte(table: str = "paper_entries", batch: str = "", order: str = "seq") -> str:
    """CTEs ``base``, ``firsts`` and ``tagged``: every row with its rejection reason.

    ``batch`` names extra key columns (comma-led, such as ', run_id'); ``order`` is the
    in-batch order expression. ``tagged`` adds ``pre``, ``okey`` and ``reason``.
    """
    keys = ["id"] + [c.strip() for c in batch.split(",") if c.strip()]
    on = " AND ".join(f"b.{k} = f.{k}" for k in keys)
    return (
        f"base AS (SELECT *, {pre_reason()} AS pre, {order} AS okey FROM {table}), "
        f"firsts AS (SELECT {', '.join(keys)}, min(okey) AS first_key FROM base WHERE pre IS NULL "
        f"GROUP BY {', '.join(keys)}), "
        f"tagged AS (SELECT b.*, coalesce(b.pre, CASE WHEN b.okey > f.first_key THEN 'duplicate_in_batch' END) "
        f"AS reason FROM base b LEFT JOIN firsts f ON {on})"
    )
