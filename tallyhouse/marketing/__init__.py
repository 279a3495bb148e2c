"""Marketing: app attribution, advertising insights and mailing activity."""
