"""The property CRM: table sync, pagination, sales reports and lead scoring."""
