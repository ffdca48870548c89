"""Jobs and queries: loads, table layouts, questions, reports and checks."""
