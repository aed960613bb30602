"""The jobs and reports: validation, normalisation, warehouse loads, reports and monitors."""
