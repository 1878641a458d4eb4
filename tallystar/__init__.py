"""A star-schema sales warehouse on Spark for ERP documents, monthly JSON sales and FX rates."""
