"""CLI registry of single-output streaming jobs that read the incident topic."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from beatledger.operators.alerts import AlertRule
from beatledger.schemas import ROLLUP_FORMAT
from beatledger.sinks.append_table import AppendTable
from beatledger.sinks.destinations import open_serving_table
from beatledger.sources.code_file import CodeFile
from beatledger.sources.topics import Topic, open_topic
from beatledger.streaming.addresses import start_bursts, start_domestic_followups
from beatledger.streaming.alerts import start_alert_transitions, start_final_alerts
from beatledger.streaming.corrections import (
    corrected_counts_table,
    start_corrected_rollups,
)
from beatledger.streaming.early_alerts import start_early_alerts
from beatledger.streaming.ingest import start_dead_letters, start_resend_filter
from beatledger.streaming.monitoring import (
    start_silence_notices,
    start_topic_health,
    topic_health_table,
)
from beatledger.streaming.rollups import (
    start_month_rollups,
    start_rollup_table,
    start_rollups,
)
from beatledger.streaming.run import Emit, StreamRun


@dataclass(frozen=True)
class Launch:
    """Start streaming jobs from shared settings. Each job opens ``output`` as the topic or table type it writes to."""

    spark: SparkSession
    source: Topic
    output: str
    run: StreamRun
    code_file: CodeFile
    rule: AlertRule

    def early_rollups(self) -> StreamingQuery:
        return start_rollups(
            self.source, self.code_file, self._topic(), Emit.EARLY, self.run
        )

    def final_rollups(self) -> StreamingQuery:
        return start_rollups(
            self.source, self.code_file, self._topic(), Emit.FINAL, self.run
        )

    def rollup_table(self) -> StreamingQuery:
        table = open_serving_table(self.spark, self.output, ROLLUP_FORMAT)
        return start_rollup_table(self.source, self.code_file, table, self.run)

    def month_rollups(self) -> StreamingQuery:
        return start_month_rollups(self.source, self.code_file, self._table(), self.run)

    def corrected_rollups(self) -> StreamingQuery:
        table = corrected_counts_table(self.spark, self.output)
        return start_corrected_rollups(self.source, self.code_file, table, self.run)

    def early_alerts(self) -> StreamingQuery:
        return start_early_alerts(
            self.source, self.code_file, self._topic(), self.run, self.rule
        )

    def final_alerts(self) -> StreamingQuery:
        return start_final_alerts(
            self.source, self.code_file, self._topic(), self.run, self.rule
        )

    def sliding_alerts(self) -> StreamingQuery:
        return start_final_alerts(
            self.source,
            self.code_file,
            self._topic(),
            self.run,
            self.rule,
            slide_days=1,
        )

    def alert_transitions(self) -> StreamingQuery:
        return start_alert_transitions(
            self.source, self.code_file, self._table(), self.run, self.rule
        )

    def dead_letters(self) -> StreamingQuery:
        return start_dead_letters(self.source, self._table(), self.run)

    def resend_filter(self) -> StreamingQuery:
        return start_resend_filter(self.source, self._table(), self.run)

    def bursts(self) -> StreamingQuery:
        return start_bursts(self.source, self._table(), self.run)

    def domestic_followups(self) -> StreamingQuery:
        return start_domestic_followups(self.source, self._table(), self.run)

    def silences(self) -> StreamingQuery:
        return start_silence_notices(self.source, self._table(), self.run)

    def topic_health(self) -> StreamingQuery:
        return start_topic_health(
            self.source, topic_health_table(self.spark, self.output), self.run
        )

    def _topic(self) -> Topic:
        return open_topic(self.spark, self.output)

    def _table(self) -> AppendTable:
        return AppendTable(self.spark, self.output)


JOBS: dict[str, Callable[[Launch], StreamingQuery]] = {
    name: method for name, method in vars(Launch).items() if not name.startswith("_")
}
