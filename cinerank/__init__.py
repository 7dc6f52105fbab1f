"""Rating analytics and baseline recommendation on Spark.

The package reads a bulk ratings table, a raw film catalog and a raw feed of
new ratings, cleans and joins them, explores the rating distribution, makes
seeded stratified hold-out splits, fits additive film / user / genre effect
models with and without shrinkage, sweeps the shrinkage penalty, and scores
the models by RMSE.  Everything runs as DataFrame plans on Spark.

Layout:

* ``sources``   -- readers and parsers for the three input tables
* ``functions`` -- column-expression builders (years, titles, RMSE, grids)
* ``operators`` -- reusable DataFrame -> DataFrame operators
* ``plans``     -- the named jobs, each a function of (spark, data_dir)
* ``streaming`` -- Structured Streaming jobs over the rating feed
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
