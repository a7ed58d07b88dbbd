-- However the deliveries are loaded, the totals are those of one pass.
${product_conversion}
