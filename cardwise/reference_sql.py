"""All reference SQL of the package, by query name (see the ``reference_sql`` modules)."""

from __future__ import annotations


def reference_queries() -> dict[str, str]:
    from cardwise.functions.reference_sql import REFERENCE_SQL as columns_sql
    from cardwise.operators.reference_sql import REFERENCE_SQL as reports_sql
    from cardwise.plans.reference_sql import REFERENCE_SQL as plans_sql
    from cardwise.sources.reference_sql import REFERENCE_SQL as sources_sql
    from cardwise.streaming.reference_sql import REFERENCE_SQL as streaming_sql
    return {**columns_sql, **reports_sql, **sources_sql, **plans_sql, **streaming_sql}
