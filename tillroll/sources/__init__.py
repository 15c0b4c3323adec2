"""Sources and sinks: folders of tables, the invoice-line feed, and the warehouse storage."""
