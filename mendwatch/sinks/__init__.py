"""Output sinks: lake tables, warehouse tables and text exports."""
