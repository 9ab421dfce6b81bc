"""Jobs that help the billing staff check a run: evidence, explanations, control totals and audits."""
