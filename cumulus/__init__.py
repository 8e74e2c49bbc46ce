"""cumulus: Spark jobs for cumulative panel time series.

Running counters (confirmed cases, deaths, recoveries) arrive per region and
day, either as long daily reports or as wide feeds with one column per day.
The package cleans them into daily tables, differences them into daily and
weekly increments, ranks countries by fatality rate, finds first-case dates,
sums seasons and latitude bands, and keeps the daily table current from
incremental batches or a stream.  Every job is a DataFrame plan that treats
all regions at once; nothing is looped per country on the driver.

Layout:

- ``functions``: column expressions (parsers for the text feeds, labels).
- ``sources``: reading the feeds and writing result tables.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: the end-to-end reports, each a function of (spark, data_dir).
- ``streaming``: incremental and streaming maintenance of the daily table.
"""

__version__ = "0.1.0"
