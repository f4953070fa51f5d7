"""End-to-end jobs that turn raw input into published models, files and reports."""
