"""The survey questions, audits, catalog and report jobs as DataFrame plans."""
