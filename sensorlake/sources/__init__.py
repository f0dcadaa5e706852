"""Readers for tables, JSON lines, XML documents and message streams."""

from sensorlake.sources.tables import read_table, read_tables_dir
from sensorlake.sources.observations import read_observations
from sensorlake.sources.xml_documents import parse_observation_documents, read_xml_documents
from sensorlake.sources.streams import read_sensor_stream, read_table_stream

__all__ = ["parse_observation_documents", "read_observations", "read_sensor_stream",
           "read_table", "read_table_stream", "read_tables_dir",
           "read_xml_documents"]
