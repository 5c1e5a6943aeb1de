"""nacflow: Spark-native analytics over network-access-control (NAC) logs.

The package turns RADIUS accounting and authentication logs, endpoint
snapshots, posture results, audit trails, node-health samples, REST
response bodies and the IEEE vendor registry into reports and landed
tables.  Every job is a DataFrame plan that Catalyst optimizes and the
cluster executes; nothing is pulled through the Spark driver.

Layout:
    functions/   column expressions (MAC handling, rounding, time helpers)
    operators/   reusable DataFrame operators (latest-per-key, paging,
                 exact medians from histograms, hierarchy roll-ups, graph
                 components, lookups guarded by a size check)
    sources/     table loading with declared schemas, import CSV, JDBC,
                 ad-hoc SQL files, vendor registry parsing
    sinks/       CSV / JSON-lines / snapshot writers
    plans/       the reports and jobs, one module per subject area
    streaming/   Structured Streaming versions of the feeds
"""

__version__ = "0.1.0"
