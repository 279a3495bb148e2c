"""Back-office jobs: mapping sheets, external system exports, the date dimension, file housekeeping and reports."""
