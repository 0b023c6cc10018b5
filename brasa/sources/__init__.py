"""Reading landed detections, the export manifest and raw CSV exports."""

from brasa.sources.detections import read_table, typed_detections, raw_detection_rows

__all__ = ["raw_detection_rows", "read_table", "typed_detections"]
