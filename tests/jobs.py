"""The batch jobs by name, for tests that run many of them."""

from __future__ import annotations

from rankflow.plans import  tags
HELPERS = {"merge_ratings", "latest_ratings", "table_rows", "feed_rows"}
