"""Read and write firewall rulesets as JSON: an indented header, then one rule per line.

Documents are written as ordered part files, which `text_parts` can concatenate. The last rule must
not have a trailing comma, so it is computed up front and written as part of the footer.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.functions.jsontext import member, parse_strict, quote_string, quote_name
from hostsieve.operators.merge import RULE_ACTION, RULE_PROCESS
from hostsieve.scale.joins import salted_join
from hostsieve.scale.scratch import materialize, scratch_scope
from hostsieve.scale.sizing import deduplicate_rows, repartition_by_keys
from hostsieve.sources import text_parts, text_reader

_RULES_START = '  "rules": ['
_RULE_START = '    { "action": '
_DOCUMENT_END = "  ]\n}"
_RULE_SCHEMA = "action STRING, process STRING, `remote-domains` STRING"


def write_rulesets(headers_df: DataFrame, domains_df: DataFrame, path: str) -> None:
    """Write one document per header as part files, with one rule per distinct domain.

    The inputs are joined on `file_name`; `headers_df` also needs the columns from
    `merge.add_ruleset_headers`. A header with no domains produces a valid document with no rules.
    """
    with scratch_scope(headers_df.sparkSession):
        rules_df = materialize(domains_df.select("file_name", "domain").distinct())
        n_rules = rules_df.count()
        # Repartition first: max() on strings uses a sort aggregate, which sorts all rows in a task.
        partitioned_df = repartition_by_keys(rules_df, rules_df.columns, n_rules)
        last_domains_df = partitioned_df.groupBy("file_name").agg(
            F.max("domain").alias("last")
        )
        headers_df = materialize(headers_df.join(last_domains_df, "file_name", "left"))
        rules_df = salted_join(
            rules_df, headers_df.select("file_name", "last"), "file_name"
        )
        _write(path, headers_df, rules_df, n_rules, F.col("last"), "file_name")


def write_ruleset(header_df: DataFrame, domains_df: DataFrame, path: str) -> None:
    """Like `write_rulesets`, but write a single document with all domains directly to `path`."""
    last_domain, n_rows = domains_df.agg(F.max("domain"), F.count("*")).first()
    rules_df = deduplicate_rows(domains_df.select("domain"), n_rows)
    _write(path, header_df, rules_df, n_rows, F.lit(last_domain).cast("string"))


def read_rules(spark: SparkSession, path: str, in_parts: bool = False) -> DataFrame:
    """Read rules from the JSON files in a directory, or from part files if `in_parts` is set.

    Returns `file_name`, `pos`, `action`, `process` and `remote_domains`. Files are parsed line by
    line, so a document never has to fit in memory.
    """
    if in_parts:
        lines_df = text_parts.scan_parts(spark, path)
    else:
        lines_df = text_reader.scan_plain_lines(spark, path, ".json")
    return (
        text_reader.number_lines(lines_df.filter(F.col("line").startswith(_RULE_START)))
        .withColumn("rule", parse_strict(F.col("line"), _RULE_SCHEMA))
        .select("file_name", F.col("line_no").alias("pos"), "rule.*")
        .withColumnRenamed("remote-domains", "remote_domains")
    )


def _write(
    path: str,
    headers_df: DataFrame,
    rules_df: DataFrame,
    n_rows: int,
    last_domain: Column,
    *partition_cols: str,
) -> None:
    footer = F.concat_ws(
        "\n",
        F.when(last_domain.isNotNull(), _format_rule(last_domain)),
        F.lit(_DOCUMENT_END),
    )
    text_parts.write_parts(
        path,
        headers_df.select(
            *partition_cols, _format_header().alias("head"), footer.alias("tail")
        ),
        rules_df.filter(F.col("domain") != last_domain).select(
            *partition_cols, "domain"
        ),
        "domain",
        F.concat(_format_rule(F.col("domain")), F.lit(",")),
        n_rows,
    )


def _format_rule(domain: Column) -> Column:
    prefix = (
        f'{_RULE_START}"{RULE_ACTION}", "process": "{RULE_PROCESS}", "remote-domains": '
    )
    return F.concat(F.lit(prefix), quote_name(domain), F.lit(" }"))


def _format_header() -> Column:
    def format_attribution(source: Column) -> Column:
        fields = (
            member(key, quote_string(source[key]))
            for key in ("name", "license", "license_url")
        )
        return F.concat(
            F.lit("    {\n      "), F.concat_ws(",\n      ", *fields), F.lit("\n    }")
        )

    upstream = F.col("upstream_blocklists")
    attributions = F.concat(
        F.lit("[\n"),
        F.array_join(F.transform(upstream, format_attribution), ",\n"),
        F.lit("\n  ]"),
    )
    members = F.concat_ws(
        ",\n  ",
        member("description", quote_string(F.col("description"))),
        member("name", quote_string(F.col("name"))),
        member(
            "upstream_blocklists",
            F.when(F.size(upstream) > 0, attributions).otherwise("[]"),
        ),
        member("copyright", quote_string(F.col("copyright"))),
        member("source", quote_string(F.col("source"))),
    )
    return F.concat(F.lit("{\n  "), members, F.lit(f",\n{_RULES_START}"))
