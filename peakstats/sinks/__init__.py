"""Writers: key-tab-value text files, partitioned tables and keyed document stores."""

from peakstats.sinks.text import write_key_value_lines
from peakstats.sinks.documents import DocumentLog, write_documents, ClientDocumentSink

__all__ = ["write_key_value_lines", "DocumentLog",
           "write_documents", "ClientDocumentSink"]
