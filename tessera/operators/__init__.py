"""DataFrame-to-DataFrame operators.

* ``cells`` - cell resolution under each pick, summaries, conflicts, document dedupe and
  skew-safe cell histories.
* ``pivot`` - cells to one row per pair, and discovery of the ids present.
* ``entities`` - matching signal numbers to entity keys.
* ``joins`` - pair-keyed joins of every type and the pair grid.
* ``quality`` - validation checks, entity problems and orphans.
* ``sketches`` - approximate distinct counts that stay within their bound for every group.
* ``best_scored`` - the best-scored products of each customer, without scoring every pair.
* ``models`` - the purchase classifier and implicit-feedback recommendations.
"""
