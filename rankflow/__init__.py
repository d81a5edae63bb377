"""rankflow: ranking and recommendation analytics on Apache Spark.

The package answers four families of questions over two datasets:

* geotagged photos with a place gazetteer: the busiest localities and their
  commonest tags, and per country the localities (and their leading
  neighbourhoods) with the most distinct photographers;
* movie ratings with a catalogue: the most active raters per genre, and
  item-based collaborative filtering recommendations for one person.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans, prunes and pushes down the whole
job.  Jobs in :mod:`rankflow.plans` read the named tables from a folder and
return a lazy result; :mod:`rankflow.streaming` keeps the same results current
while rows arrive.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
