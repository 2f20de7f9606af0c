"""stormline: outage-risk analytics as Spark jobs.

Cleans and labels outage event tables, derives model features, scores events and
scoring requests with stored boosted-tree models, explains scores with exact
Shapley attributions, measures model quality, detects input drift and monitors
the request stream. Every job is a DataFrame plan; see README.md.
"""

__version__ = "0.1.0"
