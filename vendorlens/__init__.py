"""vendorlens: supplier scorecards for purchasing and inventory data, built on Spark.

The library scores every (item, supplier) pair on three factors over a trailing window:

* price: the supplier's latest ordered price against the item's peer benchmark;
* lead time: how close each receipt arrived to the lead-time standard, weighted by quantity;
* quality: the incoming-inspection pass rate against the item's peer benchmark.

The factors are combined into two- and three-factor scorecards. Every step is a DataFrame
transformation over native column expressions, so Catalyst plans it and it scales with the
cluster. ``vendorlens.runs`` holds ready-to-run entry points taking ``(spark, source_dir)``.
"""

from vendorlens.config import ScorecardConfig
from vendorlens.sources.readers import SourceTables

__all__ = ["ScorecardConfig", "SourceTables"]
