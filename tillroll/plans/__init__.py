"""The jobs: extraction, staging, star-schema loads, quality checks, reports, analytics and end-to-end loads."""
