"""corate: item-to-item collaborative filtering on Spark.

Given a table of user ratings and a movie catalog, corate finds the movies
rated by the same users, scores every co-rated pair by cosine similarity over
the co-raters, keeps the confident pairs and ranks the most similar titles per
anchor title.  Everything is expressed as DataFrame transformations so Catalyst
plans the shuffles, partial aggregations and top-k cuts.

Sub-packages:

* ``functions`` -- column expressions (field splitting, scoring, UTC calendar).
* ``sources``   -- readers and writers: raw delimited lines, typed tables,
  stored stages, tab-separated neighbor text.
* ``operators`` -- the building blocks: pairing, pair sums, scores, titles,
  ranking, histories, de-duplication.
* ``plans``     -- composed jobs and reports over a data folder.
* ``streaming`` -- Structured Streaming versions of ingest and maintenance.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
