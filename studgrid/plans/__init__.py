"""Catalog-specific jobs built from the generic operators.

* ``report``: name lookups, the category/color report, its log, history, export and forecast.
* ``mart``: the color and category dimensions, the parts fact and the mart build.
* ``catalog``: analytics over sets, inventories, colors, parts and themes.
* ``hierarchy``: theme trees and loops, subtree rollups, relationship closure, variant families,
  nested-set explosion.
* ``loads``: cleaning, isolated, direct, phased, resumable and typed loads.
* ``ingest``: typed CSV ingestion with a quarantine.
* ``orphan_jobs``: dropping orphan inventories and quarantining inventory lines.
* ``baskets``: frequent part pairs, recommendations, near-duplicate inventories.
* ``learn``: the name-based category classifier, its review and name clusters.
* ``refresh``: the whole chain as one rerunnable call.
"""
