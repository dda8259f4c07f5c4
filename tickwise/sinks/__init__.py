"""Writers: message logs, the chart store, document tables and bulk requests."""
