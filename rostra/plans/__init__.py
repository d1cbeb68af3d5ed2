"""Read-only queries: views, reports, audits and analyses of workload and cost."""
