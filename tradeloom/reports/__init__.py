"""Reports on sales, products, prices, fulfilment and retailers."""
