"""The layered warehouse: five sources, seven intermediate models and a seven-mart star schema."""
