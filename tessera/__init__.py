"""tessera: batch and streaming analytics of text, fire-weather readings,
commodity-trade extracts and DNA sequences on Apache Spark.

Subpackages:

* ``functions``: column expressions (tokenizer, number grammars, layouts);
* ``sources``: readers of tables, text, delimited extracts and key/value
  output folders, and writers of results;
* ``operators``: DataFrame-to-DataFrame statistics per domain;
* ``plans``: named queries over a folder of input tables, and file jobs;
* ``streaming``: jobs that keep results current as input arrives.
"""
