"""Registrable domains: the part of a host that one owner registers, found with public-suffix rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.links import extract_message_links, url_host


def registrable_domains(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` and ``domain`` of every different host.

    A rule is labels joined by dots and matches a host that ends in them; a leading ``*`` stands for any one label.
    A leading ``!`` marks an exception.  The suffix of a host is its longest matching exception without the first
    label, else what its longest other matching rule covers, else its last label.  The domain is the suffix with the
    label before it.  A host that is itself a suffix, has an empty label or is four numbers is its own domain.

    Every ending of a host is looked up among the rules by equality, once as it is and once with ``*`` for its
    first label, up to the length of the longest rule.
    """
    exception = F.col("rule").startswith("!")
    known = rules.select(F.when(exception, F.substring("rule", 2, 1 << 30)).otherwise(F.col("rule")).alias("ending"), exception.alias("exception"))
    longest = known.agg(F.max(F.size(F.split("ending", r"\.")))).first()[0] or 1
    labels = hosts.select("host").distinct().withColumn("labels", F.split("host", r"\."))
    own = F.exists("labels", lambda x: x == "") | F.col("host").rlike(r"\A[0-9]+(\.[0-9]+){3}\z")
    endings = labels.where(~own).select(
        "host", "labels", F.explode(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(longest)))).alias("n")
    )
    rest = F.slice("labels", F.size("labels") - F.col("n") + 2, F.col("n") - 1)
    first = F.element_at("labels", -F.col("n"))
    tried = endings.select(
        "host", "n", F.explode(F.array_distinct(F.array(first, F.lit("*")))).alias("start"), rest.alias("rest")
    ).select("host", "n", F.array_join(F.concat(F.array("start"), "rest"), ".").alias("ending"))
    matched = tried.join(known, "ending").groupBy("host").agg(
        (F.max(F.when(F.col("exception"), F.col("n"))) - 1).alias("excepted"), F.max(F.when(~F.col("exception"), F.col("n"))).alias("covered")
    )
    suffix = F.coalesce("excepted", "covered", F.lit(1))
    ending = F.slice("labels", -(suffix + 1), suffix + 1)
    domain = F.when(own | (F.size("labels") <= suffix), F.col("host")).otherwise(F.array_join(ending, "."))
    return labels.join(matched, "host", "left").select("host", domain.alias("domain"))


def link_domains_by_chat(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Links and distinct messages per chat and registrable domain."""
    links = extract_message_links(messages).withColumn("host", url_host())
    per_host = links.groupBy("source_chat_id", "source_message_id", "host").agg(F.count(F.lit(1)).alias("links"))
    domains = registrable_domains(links, rules)
    # hosts of one message can share a domain, so its links are put together before messages are counted
    per_message = per_host.join(domains, "host").groupBy("source_chat_id", "source_message_id", "domain").agg(F.sum("links").alias("links"))
    return per_message.groupBy("source_chat_id", "domain").agg(F.sum("links").alias("links"), F.count(F.lit(1)).alias("messages"))
