"""Reports over the stored tables: popularity, dashboards, retention, audits and duplicate accounts."""
