"""Sources and sinks: feed layouts, CSV drop folders, text inputs and tables."""
