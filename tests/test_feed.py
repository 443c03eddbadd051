"""XML feed jobs: the flatten job's outputs agree with the single queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from latentspark.plans import feed
from latentspark.sources import tables


def test_flatten_counts_match_queries_and_rerun(spark, small_dir, tmp_path):
    out = str(tmp_path / "flatten")
    envelopes = tables.feed_envelopes(spark, small_dir)
    first = dict(feed.flatten_feed(spark, envelopes, out).collect())
    again = dict(feed.flatten_feed(spark, envelopes, out).collect())
    assert first == again
    parents = feed.feed_source_parents(spark, small_dir)
    export = feed.export_records_of(feed.parent_rows_of(feed.items_of(
        feed.parse_envelopes(envelopes))))
    assert first["envelopes"] == feed.feed_envelope_parse(spark, small_dir).count()
    assert first["quarantined_files"] == feed.quarantined_files(envelopes).count()
    assert first["parents"] == parents.count()
    assert first["children"] == feed.feed_auditor_children(spark, small_dir).count()
    assert first["exported_records"] == feed.feed_parent_export(spark, small_dir).count()
    assert first["quarantined_records"] == export.where("rejected").count()
    assert first["envelopes"] + first["quarantined_files"] == envelopes.count()


def test_export_records_have_header_width(spark, small_dir):
    width = len(feed.EXPORT_HEADER.split(feed.SEP))
    records = feed.feed_parent_export(spark, small_dir)
    widths = {r.n for r in records.select(
        F.size(F.split("record", r"\|\^\|")).alias("n")).distinct().collect()}
    assert widths <= {width}


# An envelope made up for this test: an insert with two auditors, an overwrite with a line
# break in a value, a delete that names no organization, an action with spaces around it,
# and a value that holds the separator.
ENVELOPE = """<?xml version="1.0"?>
<env:ContentEnvelope xsi:schemaLocation="http://feed.invalid/schema/v1">
  <env:Header>
    <env:Info><env:Id>urn:1</env:Id><env:TimeStamp>20240824T21:46:31+00:00</env:TimeStamp></env:Info>
    <fun:OrgId>7</fun:OrgId><fun:DataPartitionId>2</fun:DataPartitionId>
  </env:Header>
  <env:Body minVers="0.0" majVers="1" contentSet="Fundamental">
    <env:ContentItem action="Insert"><env:Data><sr:Source sourceId="5" organizationId="70">
      <sr:SourceTypeCode> 10Q </sr:SourceTypeCode>
      <sr:ContainsRestatement>TRUE</sr:ContainsRestatement>
      <sr:CumulativeAdjustmentFactor>2.50000</sr:CumulativeAdjustmentFactor>
      <sr:Auditors>
        <sr:Auditor auditorId="41"><sr:AuditorOpinionCode> NOP </sr:AuditorOpinionCode>
          <sr:IsPlayingAuditorRole>true</sr:IsPlayingAuditorRole></sr:Auditor>
        <sr:Auditor auditorId="42"><sr:AuditorOpinionCode></sr:AuditorOpinionCode></sr:Auditor>
      </sr:Auditors></sr:Source></env:Data></env:ContentItem>
    <env:ContentItem action="Overwrite"><env:Data><sr:Source sourceId="6" organizationId="70">
      <sr:ThirdPartySourceCode>R\nK</sr:ThirdPartySourceCode>
      <sr:Auditors><sr:Auditor auditorId="41"/></sr:Auditors></sr:Source></env:Data></env:ContentItem>
    <env:ContentItem action="Delete"><env:Data><sr:Source sourceId="8"/></env:Data></env:ContentItem>
    <env:ContentItem action=" Insert "><env:Data><sr:Source sourceId="9" organizationId="71">
      <sr:Auditors></sr:Auditors></sr:Source></env:Data></env:ContentItem>
    <env:ContentItem action="Insert"><env:Data><sr:Source sourceId="10" organizationId="71">
      <sr:SourceTypeCode>a|^|b</sr:SourceTypeCode></sr:Source></env:Data></env:ContentItem>
  </env:Body>
</env:ContentEnvelope>"""


def test_rows_of_one_envelope(spark, tmp_path):
    landed = dt.datetime(2024, 8, 25)
    envelopes = spark.createDataFrame(
        [("/p/1.xml", landed, ENVELOPE), ("/p/2.xml", landed, ENVELOPE + "<more/>"),
         ("/p/3.xml", landed, ENVELOPE[:400])], "file_path string, received_at timestamp, xml string")
    parents = feed.parent_rows_of(feed.items_of(feed.parse_envelopes(envelopes)))
    rows = feed.source_parents_of(parents).orderBy("item_index").select(
        "item_index", "Source_organizationId", "Source_sourceId", "SourceTypeCode",
        "ContainsRestatement", "CumulativeAdjustmentFactor", "DataPartition", "FFAction")
    assert list(map(tuple, rows.collect())) == [
        (0, 70, 5, "10Q", True, "2.50000", "Japan", "I|!|"),
        (1, 70, 6, None, None, None, "Japan", "I|!|"),
        (3, 71, 9, None, None, None, "Japan", "D|!|"),
        (4, 71, 10, "a|^|b", None, None, "Japan", "I|!|")]
    children = feed.auditor_children_of(parents).orderBy("item_index", "auditorId").select(
        "item_index", "organizationId", "sourceId", "auditorId", "AuditorOpinionCode",
        "IsPlayingAuditorRole", "FFAction")
    assert list(map(tuple, children.collect())) == [
        (0, 70, 5, 41, "NOP", True, "I|!|"), (0, 70, 5, 42, None, None, "I|!|"),
        (1, 70, 6, 41, None, None, "O|!|")]
    records = {r.item_index: r for r in feed.export_records_of(parents).collect()}
    assert records[0].record == "70|^|5|^||^|10Q" + "|^|" * 7 + "|^|2.50000|^|true" + "|^|" * 5 + "|^|I|!|"
    assert [i for i, r in sorted(records.items()) if r.rejected] == [4]

    written = dict(feed.flatten_feed(spark, envelopes, str(tmp_path / "out")).collect())
    assert written == {"envelopes": 1, "quarantined_files": 2, "parents": 4, "children": 3,
                       "exported_records": 3, "quarantined_records": 1}
