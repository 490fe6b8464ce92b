"""Named queries over a folder of input tables.

Each function takes a session and the folder holding the tables
(``text_lines``, ``trade_records``, ``fire_readings``, ``fasta_lines``,
``word_count_shards``, ``temp_partials``; one Parquet file or folder each),
runs one job over the whole tables, and returns its result as a DataFrame.
The incremental and streaming jobs keep their state under the session's
checkpoint folder (``spark.checkpoint.dir``) and return the table they keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import anomalies, exports, fire_danger, ml, passages, product_space, quality, reading_frames, sequence, shared_segments, sketches, trade, trade_series, weather, word_sets, words
from tessera.plans import jobs
from tessera.session import fresh_work_path
from tessera.sources import tables as tb
from tessera.streaming import jobs as sj
from tessera.streaming import upsert

# ---------------------------------------------------------------- text


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word over all text lines."""
    return words.word_count(tb.text_lines(spark, tables_dir))


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences per word length, two characters and up."""
    return words.word_length_histogram(tb.text_lines(spark, tables_dir))


def smoke_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One constant labelled row when the text table is not empty."""
    from tessera.operators.aggregates import first_value_per_key

    lines = tb.text_lines(spark, tables_dir).select(
        F.lit("Big Data").alias("k"), F.lit(" eh legal").alias("v")
    )
    return first_value_per_key(lines, "k", "v", marker=10)


def word_count_shard_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total count per word over stored word-count output files."""
    return words.merge_word_counts(tb.word_count_shards(spark, tables_dir))


def text_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence with its line and position."""
    return words.text_tokens(tb.text_lines(spark, tables_dir))


def key_value_lines_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored key<TAB>value lines split into key and value."""
    from tessera.sources.text import parse_key_value

    shards = tb.word_count_shards(spark, tables_dir)
    return parse_key_value(shards, "line").select("shard_file", "line_no", "key", "value")


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word in each source file."""
    return words.word_count_per_file(tb.text_lines(spark, tables_dir))


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, lines and occurrences holding each word."""
    return words.word_document_frequency(tb.text_lines(spark, tables_dir))


def word_tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weight of every word in every file (natural-log idf)."""
    return words.word_tf_idf(tb.text_lines(spark, tables_dir))


def word_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent words with their rank; ties at the boundary kept."""
    return words.word_top_k(tb.text_lines(spark, tables_dir), k=100)


def word_bigram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each pair of adjacent tokens within a line."""
    return words.word_bigram_count(tb.text_lines(spark, tables_dir))


def distinct_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row: lines, tokens, distinct words and words seen once."""
    return words.distinct_word_count(tb.text_lines(spark, tables_dir))


def line_stats_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, empty lines, tokens, longest line and last line number."""
    return words.line_stats_per_file(tb.text_lines(spark, tables_dir))


def word_cooccurrence_in_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines in which each pair of different words occurs together."""
    return words.word_cooccurrence_in_line(tb.text_lines(spark, tables_dir))


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word with the ascending list of line ids that hold it."""
    return words.inverted_index(tb.text_lines(spark, tables_dir))


def word_count_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count after NFC normalization of each line."""
    return words.word_count_normalized(tb.text_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HLL estimate of the number of distinct words."""
    return sketches.approx_distinct_words(tb.text_lines(spark, tables_dir))


def word_heavy_hitters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words holding at least 0.1 % of the tokens, with estimated counts."""
    return sketches.word_heavy_hitters(tb.text_lines(spark, tables_dir), share=0.001)


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts kept current by a streaming job over the text table."""
    src = tb.table_path(tables_dir, "text_lines")
    schema = tb.text_lines(spark, tables_dir).schema
    work = fresh_work_path(spark, "word-count-stream")
    sj.word_count_stream(spark, src, schema, f"{work}/totals", f"{work}/checkpoint")
    return sj.read_changed_totals(spark, f"{work}/totals", "word string, n bigint", "word", "n")


def word_totals_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals after folding every stored word-count run in, one run at a time."""
    base = fresh_work_path(spark, "word-totals")
    # Counts are stored by run first, so that each run reads its own only. The letter
    # keeps a folder's name a text, also where a run has none.
    shards = tb.word_count_shards(spark, tables_dir)
    folder = lambda run: F.concat(F.lit("r"), F.md5(run)).alias("folder")
    counts = words.word_count_per_run(shards).select("run", "word", "n", folder("run"))
    counts.hint("rebalance", "folder").write.partitionBy("folder").parquet(f"{base}-runs")
    stored = spark.read.schema("run string, word string, n bigint, folder string").parquet(f"{base}-runs")
    # The run names are metadata (one per output folder), not data rows.
    run = F.regexp_extract("shard_file", r"^(.*)/[^/]*$", 1)
    names = sorted(shards.select(run.alias("run"), folder(run)).distinct().collect())
    upsert.apply_runs(spark, base, ((name, stored.where(F.col("folder") == at)) for name, at in names))
    return upsert.read_totals(spark, base)


# ---------------------------------------------------------------- fire weather


def fire_mean_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall mean of usable temperatures under the label 'media'."""
    return weather.mean_temperature(tb.fire_readings(spark, tables_dir))


def fire_monthly_maxima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest temperature and wind per stored month plus the overall 'anual' row."""
    return weather.monthly_maxima(tb.fire_readings(spark, tables_dir))


def fire_monthly_mean_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of usable temperatures per stored month."""
    return weather.monthly_mean_temperature(tb.fire_readings(spark, tables_dir))


def temp_partials_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, count and mean temperature per month from stored batch states."""
    return weather.merge_mean_partials(tb.temp_partials(spark, tables_dir), ["month"])


def fire_stats_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, mean temperature, fires and burned area per weekday."""
    return weather.stats_by_weekday(tb.fire_readings(spark, tables_dir))


def fire_month_weekday_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and fires per stored month and weekday."""
    return weather.month_weekday_counts(tb.fire_readings(spark, tables_dir))


def fire_cell_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, fires, total and largest burned area and mean temperature per grid cell."""
    return weather.cell_summary(tb.fire_readings(spark, tables_dir))


def fire_top_cells_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten grid cells with the largest total burned area, ranked."""
    return weather.top_cells_by_area(tb.fire_readings(spark, tables_dir), k=10)


def fire_temp_area_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of temperature and burned area per month."""
    return weather.temp_area_correlation(tb.fire_readings(spark, tables_dir))


def fire_temp_median_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median temperature per month."""
    return weather.temp_median_by_month(tb.fire_readings(spark, tables_dir))


def fire_rate_by_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of readings with a fire per 5-degree and 2-km/h weather band."""
    return weather.fire_rate_by_conditions(tb.fire_readings(spark, tables_dir))


def fire_typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid row per reading_id; unusable readings go to the quarantine."""
    valid, _ = quality.fire_typed_load(tb.fire_readings(spark, tables_dir))
    return valid


def fire_weather_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five k-means clusters of standardized weather, with sizes and centroids."""
    return ml.weather_clusters(tb.fire_readings(spark, tables_dir), k=5)


def fire_burned_area_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on readings with id mod 5 != 0, save the model, score the rest."""
    train, held = ml.split_for_model(tb.fire_readings(spark, tables_dir))
    model = ml.train_fire_model(train)
    work = fresh_work_path(spark, "fire-model")
    model.write().save(f"{work}/model")
    ml.score_fire_model(model, held).write.parquet(f"{work}/scores")
    return spark.read.parquet(f"{work}/scores")


def fire_monthly_maxima_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly and overall maxima kept current by a streaming job."""
    src = tb.table_path(tables_dir, "fire_readings")
    schema = tb.fire_readings(spark, tables_dir).schema
    work = fresh_work_path(spark, "fire-maxima-stream")
    sj.fire_monthly_maxima_stream(spark, src, schema, f"{work}/maxima", f"{work}/checkpoint")
    return sj.read_maxima(spark, f"{work}/maxima")


# ---------------------------------------------------------------- trade


def trade_country_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows reported by Brazil (exact name)."""
    return trade.country_count(tb.trade_records(spark, tables_dir), "Brazil")


def trade_count_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per year text, header lines skipped."""
    return trade.count_per_year(tb.trade_records(spark, tables_dir))


def trade_top_commodity_per_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flow, the 2016 row with the largest quantity and its commodity code."""
    return trade.top_commodity_per_flow(tb.trade_records(spark, tables_dir), "2016")


def trade_mean_value_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean plain-decimal trade value per year."""
    return trade.mean_value_per_year(tb.trade_records(spark, tables_dir))


def trade_mean_unit_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean per-row unit price of Brazil's exports by year, category and unit."""
    return trade.mean_unit_price(tb.trade_records(spark, tables_dir), "Export", "Brazil")


def trade_max_value_per_unit_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest single-row trade value per unit and year."""
    return trade.max_value_per_unit_year(tb.trade_records(spark, tables_dir))


def trade_count_per_flow_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per flow and year."""
    return trade.count_per_flow_year(tb.trade_records(spark, tables_dir))


def trade_count_per_country_flow_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per country, flow and year."""
    return trade.count_per_country_flow_year(tb.trade_records(spark, tables_dir))


def trade_value_per_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total value of commodity detail rows per country, flow and year."""
    return trade.value_per_country_year(tb.trade_records(spark, tables_dir))


def trade_balance_per_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports, imports and their balance per country and year."""
    return trade.balance_per_country_year(tb.trade_records(spark, tables_dir))


def trade_top_exporters_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest exporters of each year, ranked."""
    return trade.top_exporters_per_year(tb.trade_records(spark, tables_dir), k=10)


def trade_top_commodities_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty commodities with the highest total value per year and flow."""
    return trade.top_commodities_per_year(tb.trade_records(spark, tables_dir), k=20)


def trade_weighted_unit_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total value over total quantity per commodity, unit and year."""
    return trade.weighted_unit_price(tb.trade_records(spark, tables_dir))


def trade_unit_price_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact unit-price quartiles and outlier counts per commodity and unit."""
    return trade.unit_price_distribution(tb.trade_records(spark, tables_dir))


def trade_value_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change of each country's value per flow."""
    return trade.value_growth(tb.trade_records(spark, tables_dir))


def trade_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of a country's value per flow and year."""
    return trade.category_share(tb.trade_records(spark, tables_dir))


def trade_distinct_commodities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct commodity codes and rows per country and flow."""
    return trade.distinct_commodities(tb.trade_records(spark, tables_dir))


def trade_distinct_commodities_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HLL estimate of distinct commodity codes per country and flow."""
    rows = tb.trade_records(spark, tables_dir).where(
        (F.col("year") != "year") & (F.col("comm_code") != "TOTAL")
    )
    est = sketches.approx_distinct(rows, "comm_code", ["country_or_area", "flow"])
    return est.withColumnRenamed("estimate", "commodities_estimate")


def trade_value_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of value per category."""
    from tessera.functions.numbers import plain_decimal

    rows = tb.trade_records(spark, tables_dir).select(
        "category", plain_decimal("trade_usd").alias("v")
    ).where(F.col("category").isNotNull() & F.col("v").isNotNull())
    return sketches.approx_quantiles(rows, "v", ["category"], {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def trade_sample_by_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded 1 % Bernoulli sample of trade rows, the same rate in every flow."""
    from tessera.operators.aggregates import sample_within

    rows = tb.trade_records(spark, tables_dir).where(F.col("year") != "year")
    return sample_within(rows, fraction=0.01, seed=42)


def trade_country_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country spellings that differ only in case or surrounding space, with the usual one."""
    return trade.country_name_variants(tb.trade_records(spark, tables_dir))


def trade_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported TOTAL rows against the sum of detail rows per country, flow and year."""
    return trade.total_reconciliation(tb.trade_records(spark, tables_dir))


def trade_unit_price_all_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean per-row unit price for every country and flow, positive quantities only."""
    return trade.unit_price_all_countries(tb.trade_records(spark, tables_dir))


def trade_typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed valid trade lines; invalid ones go to the quarantine."""
    typed, _ = quality.trade_typed_load(tb.trade_records(spark, tables_dir))
    return typed


def trade_number_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per numeric field and kind of number text."""
    return quality.number_check(tb.trade_records(spark, tables_dir))


def trade_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct trade line once, with its number of copies."""
    return quality.exact_dedup(tb.trade_records(spark, tables_dir).select(*quality.TRADE_COLUMNS))


def trade_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract file: lines, headers, repeats, bad values and late loads."""
    return quality.load_audit(tb.trade_records(spark, tables_dir))


def trade_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed table kept by the incremental loader over the trade table."""
    src = tb.table_path(tables_dir, "trade_records")
    schema = tb.trade_records(spark, tables_dir).schema
    work = fresh_work_path(spark, "trade-load")
    sj.incremental_trade_load(
        spark, src, schema, f"{work}/typed", f"{work}/quarantine", f"{work}/manifest",
        f"{work}/checkpoint",
    )
    return sj.read_loaded_table(spark, f"{work}/typed", f"{work}/manifest")


def trade_count_per_year_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per year kept current by a streaming job."""
    src = tb.table_path(tables_dir, "trade_records")
    schema = tb.trade_records(spark, tables_dir).schema
    work = fresh_work_path(spark, "trade-year-stream")
    sj.trade_count_per_year_stream(spark, src, schema, f"{work}/counts", f"{work}/checkpoint")
    return sj.read_result(spark, f"{work}/counts", "year string, n bigint")


def trade_load_windows_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly load windows of the trade table, closed two hours after their end."""
    src = tb.table_path(tables_dir, "trade_records")
    schema = tb.trade_records(spark, tables_dir).schema
    work = fresh_work_path(spark, "trade-load-windows")
    sj.load_windows(spark, src, schema, f"{work}/windows", f"{work}/checkpoint")
    return sj.read_result(
        spark, f"{work}/windows",
        "window_start timestamp, window_end timestamp, records bigint, value_usd double",
    )


# ---------------------------------------------------------------- sequences


def fasta_base_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each sequence symbol over all FASTA files."""
    return sequence.base_counts(tb.fasta_lines(spark, tables_dir))


def fasta_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shannon entropy of the pooled symbol distribution, with each symbol's bits."""
    return sequence.base_entropy(tb.fasta_lines(spark, tables_dir))


def fasta_sequence_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-header FASTA line, unchanged."""
    return sequence.sequence_lines(tb.fasta_lines(spark, tables_dir))


def fasta_records_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per FASTA record: id, description and full sequence."""
    return sequence.records_table(tb.fasta_lines(spark, tables_dir))


def fasta_record_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, GC share, unknown, soft-masked and other symbols per record."""
    return sequence.record_stats(tb.fasta_lines(spark, tables_dir))


def fasta_entropy_per_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shannon entropy of each record's symbol distribution."""
    return sequence.entropy_per_record(tb.fasta_lines(spark, tables_dir))


def fasta_kmer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every DNA 3-mer over all records, across line breaks."""
    return sequence.kmer_counts(tb.fasta_lines(spark, tables_dir), k=3)


def fasta_gc_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GC share in consecutive 1000-symbol windows of every record."""
    return sequence.gc_windows(tb.fasta_lines(spark, tables_dir), w=1000)


# ---------------------------------------------------------------- set-aside rows


def inverted_index_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (word, line_id): the stored form of the word index."""
    return words.inverted_index_postings(tb.text_lines(spark, tables_dir))


def trade_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade lines the typed load sets aside, unchanged, with their reason."""
    _, quarantine = quality.trade_typed_load(tb.trade_records(spark, tables_dir))
    return quarantine


def fire_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings (one per reading_id) that the weather jobs cannot use, with the reason."""
    _, quarantine = quality.fire_typed_load(tb.fire_readings(spark, tables_dir))
    return quarantine.select("reading_id", "reason")


def word_count_shard_invalid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored count lines without a valid word and 64-bit count."""
    return words.invalid_count_lines(tb.word_count_shards(spark, tables_dir))


# ---------------------------------------------------------------- profiles


def word_count_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored word counts per run and word, for auditing runs before they are merged."""
    return words.word_count_per_run(tb.word_count_shards(spark, tables_dir))


def fire_cell_monthly_maxima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly maxima of temperature and wind per grid cell, with a per-cell overall row."""
    return weather.cell_monthly_maxima(tb.fire_readings(spark, tables_dir))


def fasta_record_kmer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3-mer profile of every FASTA record."""
    return sequence.record_kmer_counts(tb.fasta_lines(spark, tables_dir), k=3)


def trade_revealed_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each country specializes in exporting each commodity, per year."""
    return exports.revealed_advantage(tb.trade_records(spark, tables_dir))


def trade_export_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of years in which a country exported a commodity."""
    return exports.export_spells(tb.trade_records(spark, tables_dir))


def trade_commodity_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usual description, category and unit of every commodity code."""
    return exports.commodity_lookup(tb.trade_records(spark, tables_dir))


def trade_late_load_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each extract file that came late, by days, to size a lateness limit."""
    return quality.late_loads(tb.trade_records(spark, tables_dir))


def fire_identical_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that were entered again under a new id."""
    return quality.identical_readings(tb.fire_readings(spark, tables_dir))


def word_count_stored_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored word-count outputs against a fresh count, word by word."""
    return words.stored_count_check(tb.text_lines(spark, tables_dir), tb.word_count_shards(spark, tables_dir))


def trade_export_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How alike the exports of each two countries are, per year, to find competitors."""
    return exports.export_similarity(tb.trade_records(spark, tables_dir))


def trade_country_fitness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Economic fitness of each exporting country per year."""
    return exports.country_fitness(tb.trade_records(spark, tables_dir), rounds=20)


def trade_report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All trade reports in one job: written as text folders, and as one table."""
    return jobs.run_trade_reports(tb.trade_records(spark, tables_dir), fresh_work_path(spark, "trade-reports"))


def fire_cell_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot and cold spots of burned area among neighbouring grid cells."""
    return weather.cell_hotspots(tb.fire_readings(spark, tables_dir))


def fasta_masked_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown and soft-masked stretches of every record, for tools that skip them."""
    return sequence.masked_intervals(tb.fasta_lines(spark, tables_dir))


def fasta_open_reading_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open reading frames of every record on both strands, with their protein."""
    return reading_frames.open_reading_frames(tb.fasta_lines(spark, tables_dir))


def word_spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word the most frequent word one edit away, to find typing errors."""
    return words.spelling_suggestions(tb.text_lines(spark, tables_dir))


def trade_value_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years in which a country's trade moves to a new level."""
    return trade_series.value_breaks(tb.trade_records(spark, tables_dir))


def trade_price_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade record with the last price of its commodity known before."""
    return trade_series.price_asof(tb.trade_records(spark, tables_dir))


def trade_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly Fisher price index of each country's trade per flow."""
    return trade_series.price_index(tb.trade_records(spark, tables_dir))


def trade_product_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strongest links between commodities that the same countries export."""
    return product_space.product_space(tb.trade_records(spark, tables_dir))


def trade_load_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts in which each extract file was loaded, by a streaming job."""
    src = tb.table_path(tables_dir, "trade_records")
    schema = tb.trade_records(spark, tables_dir).schema
    work = fresh_work_path(spark, "load-sessions")
    sj.load_sessions_stream(spark, src, schema, f"{work}/bursts", f"{work}/checkpoint")
    return sj.read_result(spark, f"{work}/bursts", "source_file string, started timestamp, ended timestamp, lines bigint")


def word_sets_frequent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of words that at least one line in a hundred holds together."""
    return word_sets.frequent_word_sets(tb.text_lines(spark, tables_dir))


def fire_danger_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buildup index, fire weather index and daily severity of every reading."""
    return fire_danger.danger_index(tb.fire_readings(spark, tables_dir))


def fire_weather_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unlike all others the weather of each reading is, to find faulty sensors."""
    return anomalies.weather_anomalies(tb.fire_readings(spark, tables_dir))


def fasta_shared_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of 16 bases or more that two records share, on either strand."""
    return shared_segments.shared_segments(tb.fasta_lines(spark, tables_dir))


def text_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of four words or more that several files share, to trace quotations."""
    return passages.repeated_passages(tb.text_lines(spark, tables_dir))
