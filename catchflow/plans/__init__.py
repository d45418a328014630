"""Reports, audits, sinks and the runnable jobs built from the operators."""
