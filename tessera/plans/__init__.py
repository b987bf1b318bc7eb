"""Jobs over a set of collections; each takes a session and the collections and returns a
DataFrame, writing its product first where the job is a write.

* ``training`` - the training matrix under each pick, its preview, CSV export, stage counts
  and fill rates; ``job`` runs the matrix from settings.
* ``matrix`` - the matrix builders the jobs share.
* ``cells`` - cell resolution, conflicts, histories, per-kind pivots and the joins of
  features with labels.
* ``audit`` - validation, entity problems, orphans, match reports, profiles, id discovery,
  feed volume and late arrivals.
* ``analytics`` - approximate counts and quantiles, statistics, correlations, inference
  evaluation, daily rates, interactions, coverage and activity.
* ``io`` - scans of every collection and the save-mode and codec jobs.
* ``design`` - model-design fetch requests.
* ``models`` - purchase classifier, scoring and recommendations.
* ``streams`` - the streaming jobs run to the end of the available data.
* ``incremental`` - merging new signals into an existing matrix table.

Reference SQL for the jobs with a fully determined result sits beside them as ``<job>.sql``.
"""
