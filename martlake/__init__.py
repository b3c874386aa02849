"""martlake: marketplace analytics as Spark jobs.

Raw marketplace exports (order lines, products, merchants, payments, returns,
promotion sign-ups) and a database-estate inventory go in; a star schema, a
data-quality gate with a row ledger, exploratory profiles, RFM segments, KPI
scorecards, demand forecasts with stock commitments, and schema-drift audits
come out.  Every job is a lazy DataFrame plan; nothing is collected to the
Spark driver except a handful of scalars where a plan needs a constant.
"""

from martlake.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
