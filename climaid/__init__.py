"""Climate aid and climate finance statistics on Spark.

The library turns a ledger of development-aid payment lines into yearly climate aid
(net, ODA only) and climate finance (gross, with the development finance fund's own
investments) tables, the report datasets behind them and headline figures.  Every
step is a plain DataFrame transformation built from Spark SQL expressions, so the
same code runs on a laptop and on a cluster reading the full ledger.

Sub-packages:

* ``functions`` - column expressions: Rio-marker weights, null-propagating sums,
  rounding, decimal-comma text, header normalisation.
* ``operators`` - reusable relational steps: partial sums that roll up, key-list
  membership joins with a checked broadcast, pooled two-period ratios, year grids.
* ``sources`` - readers and writers: the typed ledger, semicolon key lists, the share
  table over JDBC, published tables.
* ``plans`` - the statistics themselves: scopes, fund and multilateral attribution,
  the eight published tables, the report datasets and the jobs that run them.
* ``streaming`` - incremental yearly totals over a landing folder of ledger files.
"""

from climaid.config import Methodology, DEFAULT_METHOD

__all__ = ["Methodology", "DEFAULT_METHOD"]
